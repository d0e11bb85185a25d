"""Text templates for license detection."""

import re
from collections.abc import Sequence

from ladderlens.llm.words import PLAIN_WORD


class LicenseTemplate:
    """License text with its *key phrases* in braces. A match requires every key phrase.

    The other words only raise the score. ``is_base`` marks generic license family names.
    """

    def __init__(self, label: str, text: str, *, is_base: bool = False):
        self.label, self.is_base = label, is_base
        self.words: list[str] = []
        self.key_phrases: list[range] = []
        for i, segment in enumerate(re.split(r"\{(.*?)\}", text)):
            start = len(self.words)
            self.words += re.findall(PLAIN_WORD, segment.encode().lower().decode())
            if i % 2:
                self.key_phrases.append(range(start, len(self.words)))
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"the template for {label} needs key phrases, each with a word"
            )

    @property
    def slack(self) -> int:
        """Tolerance, in words, for a key phrase's position relative to the other key phrases."""
        return (
            0
            if len(self.key_phrases[0]) == len(self.words)
            else 2 + len(self.words) // 5
        )


# Names of the common license families.
_FAMILIES = {
    "gpl": "{GNU General Public License}",
    "apache": "{Apache License}",
    "cc-by": "{CC BY}",
    "mit": "{MIT License}",
}

# Standard public license notices, and short forms that identify a version or variant.
_GPL_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
    "as published by the Free Software Foundation, either {version %d} of the License"
)
_NOTICES = [
    ("gpl-2.0", _GPL_NOTICE % 2),
    ("gpl-3.0", _GPL_NOTICE % 3),
    ("gpl-2.0", "licensed under the {GNU General Public License, version 2}"),
    ("gpl-3.0", "licensed under the {GNU General Public License, version 3}"),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    ("agpl", "under the terms of the {GNU Affero General Public License}"),
    (
        "apache-2.0",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to {deal in the Software '
        "without restriction}",
    ),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    ("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    (
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    ("cc-by-sa", "licensed under {CC BY-SA} 4.0"),
    ("cc-by-nc", "licensed under {CC BY-NC} 4.0"),
    ("cc-by-nd", "licensed under {CC BY-ND} 4.0"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    ("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    ("all-rights-reserved", "Copyright. {All rights reserved}."),
]

TEMPLATES: Sequence[LicenseTemplate] = (
    *(LicenseTemplate(label, text, is_base=True) for label, text in _FAMILIES.items()),
    *(LicenseTemplate(label, text) for label, text in _NOTICES),
)
