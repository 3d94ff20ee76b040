"""Text templates for detecting common licenses, keyed by SPDX identifier."""

import re
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each license in one-sentence notices.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GNU General Public License v2.0",
        "the GPLv2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GNU General Public License v3.0",
        "the GPLv3",
    ],
    "GPL-1.0-or-later": ["the GNU General Public License", "the GPL"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
# Abbreviation and full name of each Creative Commons license type.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Optional version suffixes in the SPDX identifiers of GNU licenses.
VERSION_SCOPES = ["only", "or-later"]
# Opening phrases of one-sentence notices.
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This code is",
    "This file is",
    "Text is",
]
NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""
_BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)

# Excerpts from the license texts and their standard file headers.
LICENSE_PASSAGES = {
    "MIT": [_MIT, f"{_MIT} {_MIT_CONDITIONS}"],
    "ISC": [_ISC],
    "BSD-2-Clause": [_BSD, f"{_BSD} {_BSD_CONDITIONS}"],
    "BSD-3-Clause": [
        _BSD_THIRD_CONDITION,
        f"{_BSD} {_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}",
    ],
    "Apache-2.0": [_APACHE],
    "MPL-2.0": [_MOZILLA],
    "GPL-1.0": [_GNU.format("General", "1").replace(" of the License", "")],
    "GPL-2.0": [_GNU.format("General", "2")],
    "GPL-3.0": [_GNU.format("General", "3")],
    "LGPL-2.0": [_GNU.format("Library General", "2")],
    "LGPL-2.1": [_GNU.format("Lesser General", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser General", "3")],
    "AGPL-3.0": [_GNU.format("Affero General", "3")],
    "Unlicense": [_UNLICENSE],
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
    ],
}


def load_full_licenses() -> list[tuple[str, str]]:
    """Load each text in ``license_texts``, minus copyright lines, both with and without its "how to apply" appendix."""
    templates = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=str):
        text = re.sub(
            r"(?m)^\s*(?:Copyright \([Cc]\) .*|All rights reserved\.)$",
            "",
            file.read_text(encoding="utf-8"),
        )
        terms = re.split("END OF TERMS AND CONDITIONS|ADDENDUM: How to use", text)[0]
        templates += [
            (file.name.removesuffix(".txt"), variant)
            for variant in dict.fromkeys([text, terms])
        ]
    return templates


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for all passages, full texts, SPDX tags and one-sentence notices."""
    names_by_id = LICENSE_NAMES | {
        f"CC-{abbrev}-{version}": [
            f"CC {abbrev} {version}",
            f"a Creative Commons {full_name} {version} {scope} License",
        ]
        for abbrev, full_name in CREATIVE_COMMONS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }
    passages = [
        (license_id, passage)
        for license_id, variants in LICENSE_PASSAGES.items()
        for passage in variants
    ]
    full_texts = load_full_licenses()
    base_ids = sorted({*names_by_id, *dict(full_texts)})
    scoped_ids = [
        f"{base_id}-{scope}"
        for base_id in base_ids
        if re.fullmatch(r"(.?GPL|GFDL)-[\d.]+", base_id)
        for scope in VERSION_SCOPES
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict.fromkeys(base_ids + scoped_ids)
    ]
    notices = [
        (license_id, " ".join(parts))
        for license_id, names in names_by_id.items()
        for parts in product(NOTICE_SUBJECTS, NOTICE_VERBS, names)
    ]
    return passages + full_texts + tags + notices
