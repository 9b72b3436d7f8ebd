"""Default catalog of public license texts and notices, keyed by SPDX identifier.

Short texts are defined here and long ones in `license_texts`. AGPL-3.0, the Unlicense and the
CC-BY family are matched by their notices only. To match other texts, such as the SPDX list, pass
them to `scan_licenses`.
"""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

_MIT = """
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
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{condition}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

FULL_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(condition=""),
    "BSD-3-Clause": _BSD.format(condition=_BSD_THIRD_CONDITION),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
}
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LONG_LICENSE_IDS = (
    "Apache-2.0",
    "CC0-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MPL-2.0",
)
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_RIGHTS_RESERVED_NOTICE = "All rights reserved."
_LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}
_GNU_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Fragments used to generate one-sentence license notices.
_NOTICE_SUBJECTS = ("", "This project is", "This software is", "This work is")
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (license_id, text) for full texts, with and without a title, and one-line notices."""
    yield RIGHTS_RESERVED, _RIGHTS_RESERVED_NOTICE
    yield from _iter_long_license_texts()
    for license_id, long_names in _build_license_names().items():
        names = (license_id, f"{license_id} License", *long_names)
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, article, name in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, names
        ):
            yield license_id, f"{subject} {verb} under {article} {name}."
        if license_id in FULL_TEXTS:
            titles = ("", *names, *(f"The {name}" for name in names))
            for title, rights_notice in product(titles, ("", _RIGHTS_RESERVED_NOTICE)):
                yield license_id, f"{title}\n{rights_notice}\n{FULL_TEXTS[license_id]}"


def _iter_long_license_texts() -> Iterator[tuple[str, str]]:
    """Yield each long license in full and without its "how to apply" appendix."""
    texts_dir = files("tillbook.llm") / "license_texts"
    texts = {
        name: (texts_dir / f"{name}.txt").read_text("utf-8")
        for name in _LONG_LICENSE_IDS
    }
    for license_id, text in texts.items():
        yield license_id, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield license_id, terms
            yield license_id, terms + end_marker
    # LGPL-3.0 only adds permissions to the GPL, so the two are often distributed in one file.
    yield "LGPL-3.0", f"{texts['LGPL-3.0']}\n{texts['GPL-3.0']}"


def _build_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(_LICENSE_NAMES)
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            prefixes = (f"{name}, version ", f"{name} v", f"{family}v")
            names[f"{family}-{version}"] = tuple(
                map("".join, product(prefixes, version_variants))
            )
    for terms, name in _CREATIVE_COMMONS.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            prefix = f"Creative Commons {name} {version}"
            names[f"CC-{terms}-{version}"] = (
                f"{prefix} License",
                f"{prefix} {jurisdiction} License",
            )
    return names
