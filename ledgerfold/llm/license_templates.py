"""License notice templates used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice. Square brackets mark key phrases, which must match word for word."""

    label: str
    wording: str


# Mentions of the three most common licenses by name.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

# Standard short notices and the opening words of public licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate("apache", "[SPDX-License-Identifier: Apache]-2.0"),
    LicenseTemplate("bsd", "[BSD License]"),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification",
    ),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons] [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons] [Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl", "[Eclipse Public License]"),
    LicenseTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenseTemplate("gpl", "[GNU GPL]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose]",
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy",
    ),
    LicenseTemplate("mpl", "[Mozilla Public License]"),
    LicenseTemplate("proprietary", "[All rights reserved]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
