"""Parsing and normalization of move, entity, spread and ladder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS_PER_SPREAD = 6

# A nature, a colon and the points of the six stats, e.g. "Keen:252/4/0/0/0/252".
SPREAD_PATTERN = r"\A[^:]*:[0-9]{1,3}(?:/[0-9]{1,3}){5}\z"

# The rating cutoff suffix of a ladder name, as in "open-1700".
CUTOFF_PATTERN = r"-([0-9]{1,9})\z"

# Characters removed when normalizing a name to a key: spaces and hyphens.
KEY_REMOVED_CHARS = " -"


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove its spaces and hyphens to match the move key format.

    Other punctuation, accents and the Unicode normalization form are preserved. The ``UNICODE``
    collation makes lowercasing independent of the cluster's locale.
    """
    lowercased = F.lower(F.collate(name, "UNICODE")).cast("string")
    return F.translate(lowercased, KEY_REMOVED_CHARS, "")


def is_blank_name(name: Column | str) -> Column:
    """Check whether :func:`normalize_name` would return an empty string."""
    return F.btrim(name, F.lit(KEY_REMOVED_CHARS)) == ""


def normalize_move_name(name: str) -> str:
    """Normalize a query argument in Python, using the same rules as :func:`normalize_name`."""
    return name.lower().translate(str.maketrans("", "", KEY_REMOVED_CHARS))


def nature_of_spread(spread: Column | str) -> Column:
    """Extract the nature: the spread key before its first ``:``, or the whole key without one."""
    return F.substring_index(spread, ":", 1)


def is_well_formed_spread(spread: Column | str) -> Column:
    """Check whether a spread key consists of exactly a nature and six numbers."""
    return F.regexp_like(spread, F.lit(SPREAD_PATTERN))


def points_of_spread(spread: Column | str) -> Column:
    """Parse the six stat values of a well-formed spread key into an integer array."""
    return F.split(F.substring_index(spread, ":", -1), "/").try_cast("array<int>")


def ladder_from_filename(file_name: Column | str) -> Column:
    """Extract the ladder by stripping any prefix through the first ``_`` and a final ``.json``."""
    after_period = F.substr(file_name, F.instr(file_name, "_") + 1)
    return F.regexp_replace(after_period, r"\.json\z", "")


def extract_rating_cutoff(ladder: Column | str) -> Column:
    """Extract the rating cutoff suffix of a ladder name, or return null if it has none."""
    return F.regexp_extract(ladder, CUTOFF_PATTERN, 1).try_cast("int")


def strip_rating_cutoff(ladder: Column | str) -> Column:
    """Remove the rating cutoff suffix from a ladder name."""
    return F.regexp_replace(ladder, CUTOFF_PATTERN, "")
