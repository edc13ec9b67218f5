"""Built-in license catalog data: names, standard notices and full texts of short licenses."""

from collections.abc import Iterator
from itertools import product

# Maps each SPDX identifier to (category, *aliases).
LICENSE_METADATA = {
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
    ),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
    ),
    "MPL-2.0": ("copyleft", "Mozilla Public License, v. 2.0"),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
}

# Phrases that precede the license name in a one-line notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

RIGHTS_RESERVED = "All rights reserved."

# Published license texts and their standard notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""
_ISC = f"""{_ZERO_BSD}, provided that the above copyright notice and this permission notice appear
in all copies."""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version {} of
the License, or (at your option) any later version."""
_GPL_TERMS = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_MPL_TERMS = """If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Maps each SPDX identifier to (grant, remaining terms). The grant alone identifies the license.
LICENSE_TEXTS = {
    "0BSD": (_ZERO_BSD, _ISC_TERMS),
    "Apache-2.0": (_APACHE, _APACHE_TERMS),
    "BSD-2-Clause": (_BSD_2, _BSD_TERMS),
    "BSD-3-Clause": (_BSD_3, _BSD_TERMS),
    "GPL-2.0": (_GPL.format(2), _GPL_TERMS),
    "GPL-3.0": (_GPL.format(3), _GPL_TERMS),
    "ISC": (_ISC, _ISC_TERMS),
    "MIT": (_MIT, _MIT_TERMS),
    "MPL-2.0": (_MPL, _MPL_TERMS),
}


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, category, text)`` for every built-in license text and notice variant."""
    yield "LicenseRef-All-Rights-Reserved", "restricted", RIGHTS_RESERVED
    for spdx_id, (category, *aliases) in LICENSE_METADATA.items():
        titles = [
            " ".join(parts)
            for parts in product(("", "the"), (spdx_id, *aliases), ("", "License"))
        ]
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += [f"License: {title}" for title in titles]
        texts += [
            " ".join(parts) for parts in product(NOTICE_SUBJECTS, NOTICE_VERBS, titles)
        ]
        if spdx_id in LICENSE_TEXTS:
            grant, terms = LICENSE_TEXTS[spdx_id]
            texts += [
                grant,
                *(f"{title}\n\n{grant}\n\n{terms}" for title in ("", *titles)),
            ]
        yield from ((spdx_id, category, text) for text in texts)
