"""Teammate graph algorithms. Iterative ones materialize each iteration in the checkpoint folder."""
