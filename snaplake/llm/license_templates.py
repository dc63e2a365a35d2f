"""Standard notices and texts of well-known public licenses, labeled by SPDX identifier.

Long license texts are stored verbatim in the `licenses` directory. Any file added there is loaded as a template.
"""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice to match.

    `telling` lists the phrases a match must contain, which distinguish this license from near-identical ones.
    """

    license: str
    form: str
    text: str
    telling: tuple[str, ...] = ()


# Maps each SPDX identifier to the names used for the license in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ],
}
_GRANT_PHRASES = ("Licensed under", "Released under", "Distributed under")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public
License for more details."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""


def _build_gnu_header(spdx_id: str, kind: str, version: str) -> LicenseTemplate:
    return LicenseTemplate(
        spdx_id,
        "header",
        _GNU.format(kind=kind, version=version),
        (f"GNU {kind}", f"version {version}"),
    )


def _get_name_variants(name: str) -> list[str]:
    """Return `name` with and without its leading article, and with "version" spelled out, abbreviated or omitted."""
    version_variants = [
        re.sub("[Vv]ersion ", prefix, name) for prefix in ("v", "v. ", "")
    ]
    return list(
        dict.fromkeys(
            variant
            for full_name in (name, *version_variants)
            for variant in (full_name, re.sub("^(the|a) ", "", full_name))
        )
    )


def _load_full_text_templates() -> list[LicenseTemplate]:
    paths = sorted(
        (files(__package__) / "licenses").iterdir(), key=lambda path: path.name
    )
    return [
        LicenseTemplate(
            path.name.removesuffix(".txt"), "text", path.read_text("utf-8").strip()
        )
        for path in paths
    ]


TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_2),
    LicenseTemplate("BSD-3-Clause", "text", _BSD_3),
    LicenseTemplate("Unlicense", "text", _UNLICENSE),
    *_load_full_text_templates(),
    LicenseTemplate("Apache-2.0", "header", _APACHE, ("Apache",)),
    LicenseTemplate("MPL-2.0", "header", _MPL, ("Mozilla", "2.0")),
    _build_gnu_header("GPL-2.0", "General", "2"),
    _build_gnu_header("GPL-3.0", "General", "3"),
    _build_gnu_header("LGPL-2.0", "Library General", "2"),
    _build_gnu_header("LGPL-2.1", "Lesser General", "2.1"),
    _build_gnu_header("LGPL-3.0", "Lesser General", "3"),
    _build_gnu_header("AGPL-3.0", "Affero General", "3"),
    LicenseTemplate("LicenseRef-all-rights-reserved", "notice", "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, "notice", f"{grant} {variant}.")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for variant in _get_name_variants(name)
        for grant in _GRANT_PHRASES
    ),
)
