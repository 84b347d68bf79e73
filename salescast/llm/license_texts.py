"""Phrases and templates used to detect license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. Templates in a ``family`` are nearly identical, so only the best match is reported."""

    label: str
    family: str
    text: str


# Phrases that identify a license whenever their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The prefix before "General Public License" in each GNU license name.
_GNU_NAMES = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}
# Creative Commons license abbreviations and their full names.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The standard notices and opening sentences of widely used public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License."),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache-2",
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved."),
    *(
        LicenseTemplate(
            label,
            "gnu",
            "free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} General Public License as published by the Free Software Foundation",
        )
        for label, name in _GNU_NAMES.items()
    ),
    *(
        LicenseTemplate(label, "cc", f"Licensed under {label} 4.0")
        for label in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(
            label,
            "cc",
            f"licensed under a Creative Commons {name} 4.0 International License",
        )
        for label, name in _CREATIVE_COMMONS.items()
    ),
)
