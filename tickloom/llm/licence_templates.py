"""Licence names and notice templates used by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """The text of a licence notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Licence family name -> label. Every occurrence of a name is counted.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU licence label -> (full name, versions).
_GNU_LICENCES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}

# Creative Commons abbreviation -> full name, followed by the versions in use.
_CREATIVE_COMMONS_LICENCES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Standard notices and opening grant clauses of other common licences.
_OTHER_TEMPLATES = (
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("free of charge", "any person obtaining a copy"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee",),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenceTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenceTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
)


def _gnu_notices() -> list[LicenceTemplate]:
    return [
        LicenceTemplate(
            f"{family}-{float(version)}", text, (name, f"version {version}")
        )
        for family, (name, versions) in _GNU_LICENCES.items()
        for version in versions
        for text in (
            f"under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
        )
    ]


def _creative_commons_notices() -> list[LicenceTemplate]:
    return [
        LicenceTemplate(f"cc-{abbreviation.lower()}-{version}", text, (text,))
        for abbreviation, name in _CREATIVE_COMMONS_LICENCES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {name} {version}",
        )
    ]


TEMPLATES = (*_gnu_notices(), *_creative_commons_notices(), *_OTHER_TEMPLATES)
