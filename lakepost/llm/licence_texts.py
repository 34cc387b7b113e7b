"""Reference texts of widely used licences and notices, keyed by SPDX identifier.

Licences too long to include here are matched by their digests and standard notices. Load additional
licences with ``licences.read_licence_folder``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

ZLIB_TEXT = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
APACHE_URL = " http://www.apache.org/licenses/LICENSE-2.0"

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

GNU_NOTICE = """
This {work} is free software; you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation; either version {version} of the License, or
(at your option) any later version."""

# GNU licences as (short name, full name, versions).
GNU_LICENCES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)

# Creative Commons term abbreviations, licence variants and versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENCES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# Alternative names for the remaining licences, keyed by SPDX identifier.
LICENCE_ALIASES = {
    "0BSD": ("Zero-Clause BSD",),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "Unlicense": (),
    "Zlib": (),
}

# Canonical digests of the official texts of long licences. Where a licence has two entries, the
# second excludes the appendix on how to apply the terms.
FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    ("CC0-1.0", "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c"),
    ("GFDL-1.2", "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550"),
    ("GFDL-1.3", "55b1e7c79ae6d8185da38a693cd04b963e4485cdbb206c7fa3a7c20babcea12e"),
    ("GPL-1.0", "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746"),
    ("GPL-1.0", "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4"),
    ("GPL-2.0", "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee"),
    ("GPL-2.0", "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39"),
    ("GPL-3.0", "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64"),
    ("GPL-3.0", "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1"),
    ("LGPL-2.0", "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2"),
    ("LGPL-2.0", "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e"),
    ("LGPL-2.1", "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98"),
    ("LGPL-2.1", "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3"),
    ("LGPL-3.0", "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45"),
    ("MPL-1.1", "a1ea0c4b634aa7b4256d56525c941092a1facf7d3e96c4ecb68ba71bc6744f7d"),
    ("MPL-2.0", "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b"),
)


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield an ``(SPDX identifier, text)`` pair for each known licence text and notice."""
    full_texts = {
        "0BSD": ISC.format(condition=""),
        "BSD-2-Clause": BSD_TEXT.format(third_clause=""),
        "BSD-3-Clause": BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE),
        "ISC": ISC.format(condition=ISC_CONDITION),
        "MIT": MIT,
        "Zlib": ZLIB_TEXT,
    }
    yield from full_texts.items()
    yield "Apache-2.0", APACHE_NOTICE
    yield "Apache-2.0", APACHE_NOTICE + APACHE_URL
    yield "MPL-2.0", MOZILLA_NOTICE
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for short_name, name, versions in GNU_LICENCES:
        for version, work in product(versions, ("program", "library")):
            notice = GNU_NOTICE.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{short_name}-{version}-or-later", notice

    for spdx_id, aliases in _iter_licence_names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for article, name, suffix in product(
            ("", "the "), (spdx_id, *aliases), ("", " License")
        ):
            yield spdx_id, f"Licensed under {article}{name}{suffix}."
            if spdx_id in full_texts:
                yield spdx_id, f"{article}{name}{suffix}\n{full_texts[spdx_id]}"


def _iter_licence_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENCE_ALIASES.items()
    for short_name, name, versions in GNU_LICENCES:
        for version in versions:
            version_forms = sorted({version, version.removesuffix(".0")})
            alias_parts = product(
                (name, short_name, f"GNU {short_name}"),
                (" version ", " v", "v"),
                version_forms,
            )
            yield f"{short_name}-{version}", tuple(map("".join, alias_parts))
            yield f"{short_name}-{version}-only", ()
            yield f"{short_name}-{version}-or-later", ()
    for terms, (version, scope) in product(CC_LICENCES, CC_VERSIONS.items()):
        name = f"Creative Commons {'-'.join(CC_TERMS[term] for term in terms.split('-'))} {version}"
        yield f"CC-{terms}-{version}", (name, f"{name} {scope}")
