"""Text templates for licence detection. Square brackets mark key phrases, which must match exactly."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence name or notice. Match counts and positions are also reported for ``base`` templates."""

    label: str
    text: str
    base: bool = False


BASE_TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]", base=True),
    LicenseTemplate("apache", "[Apache License]", base=True),
    LicenseTemplate("cc-by", "[CC BY]", base=True),
    LicenseTemplate("mit", "[MIT License]", base=True),
)

# The names of public licences and sentences from their standard notices.
_NOTICES = (
    ("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    ("apache-2.0", "[Apache License, Version 2.0]"),
    ("gpl-2.0", "[GNU General Public License, version 2]"),
    ("gpl-3.0", "[GNU General Public License, version 3]"),
    *(
        (
            f"gpl-{version}.0",
            "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
            f"either [version {version}] of the License",
        )
        for version in (2, 3)
    ),
    ("lgpl", "[GNU Lesser General Public License]"),
    ("agpl", "[GNU Affero General Public License]"),
    ("gfdl", "[GNU Free Documentation License]"),
    ("mpl", "[Mozilla Public License]"),
    ("epl", "[Eclipse Public License]"),
    (
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] "
        "[is hereby granted]",
    ),
    (
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    ("cc0", "[CC0 1.0]"),
    ("cc-by", "[Creative Commons Attribution]"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc-by-nc", "[CC BY-NC]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nd", "[CC BY-ND]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("all-rights-reserved", "[All rights reserved]"),
)
# Labels that are also SPDX identifier prefixes.
_SPDX_LABELS = (
    "apache-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "lgpl",
    "agpl",
    "mpl",
    "epl",
    "mit",
    "bsd",
    "isc",
    "unlicense",
)

TEMPLATES = (
    *BASE_TEMPLATES,
    *(LicenseTemplate(label, text) for label, text in _NOTICES),
    *(
        LicenseTemplate(label, f"[SPDX-License-Identifier: {label}]")
        for label in _SPDX_LABELS
    ),
)
