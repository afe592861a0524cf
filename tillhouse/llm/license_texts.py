"""Default catalogue of licence texts and notices for the licence scan, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

# Texts of the short public licences and standard headers, excluding copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Long public licences, stored as the prefix, length and SHA-256 of the canonical text. A second row covers the text
# without its appendix, or the case where normalising each paragraph separately gives a different result.
LONG_LICENSES = """\
Apache-2.0,apache license 2 january 2004 ht,9415,7eac8fd597dee83f9535e62c6da35b47e5752c5aff6d09e942284b0ef8ea2d78
Apache-2.0,apache license 2 january 2004 ht,8450,7190197911f6234bd18018b6c06bcdc73d4102c8e0e3f043252fad405fee2152
CC0-1.0,creative commons legal code cc0 ,6356,cfb977d05f8a3a1c8e64ac5061786d5fdd80889ef4cd6476d4514e82ddb02797
GFDL-1.3,gnu free documentation license 1,20587,353f3378267a6ab1df2234ab7388c2c61a1a3cd68f802959b37d0d591cb7d990
GPL-2.0,gnu general public license 2 jun,16137,2da488599cd0b9b0623134208f25debf6f206b05e28a702c10b87111e4775017
GPL-2.0,gnu general public license 2 jun,13658,b335add735b2314778aa54c7e6c98281279c8e3694e6e35bd0a953b0c1a61af1
GPL-3.0,gnu general public license 3 29 ,31476,84cef65e516667d2026840787de0fec9fdf8f12ea74d2494da55009f533bf734
GPL-3.0,gnu general public license 3 29 ,29180,e962af4bc4403a3888d494a683504a2b0d3e0ca44b97bd75616cd57df127fc05
LGPL-2.0,gnu library general public licen,22498,36dc2e348eb02dafb4ee24557796007c4daa36a7942badedfc022612f7c94bb2
LGPL-2.0,gnu library general public licen,20763,ea102537fcb802aa62b715569f0e016003fc49e692874ff38bb4069bc56def21
LGPL-2.1,gnu lesser general public licens,23442,4844c109f699f493f42e61ffd9a0a0089d613921f93edd051d93693b2e50dfc1
LGPL-2.1,gnu lesser general public licens,21708,96f19eda777716b9a909bdf46330d0f77b0de29035031a40f004a2169762bd9d
LGPL-3.0,gnu lesser general public licens,6469,d399cf479d22fab9d850e6027a2cf29e86e1e011c301768a9a1b39e7cf5cf51e
MPL-1.1,mozilla public license 1 1 defin,21251,0658ecacb4e514361974dd3bc388a31e9000a5066ea1d20af98828fc779881a2
MPL-1.1,mozilla public license 1 1 defin,21271,56ed38e2bce63342852a34e59422e506819a8e4fd1d7478c9d9fd3e73931dcc9
MPL-2.0,mozilla public license 2 definit,13585,a618b5c4b8f68bc74b18c3bf90723bcbef20c44a9394ffd17b5a1eed316eb8ae
MPL-2.0,mozilla public license 2 definit,13601,001d677b0dc51f4c62791f3de942b73b55b910a92899fc317db04aff3e1860f4"""

# Names a one-line notice may use for each licence, in addition to its SPDX identifier.
LICENSE_ALIASES = {
    "MIT": (),
    "ISC": (),
    "Unlicense": (),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL 2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL 3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL 3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL 3"),
    "CC0-1.0": ("CC0",),
}

# Creative Commons licence terms, keyed by abbreviation, and the versions in use.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_cc_aliases() -> dict[str, tuple[str, ...]]:
    aliases = {}
    for commercial_terms, derivative_terms, version in product(
        ([], ["NC"]), ([], ["ND"], ["SA"]), CC_VERSIONS
    ):
        terms = ["BY", *commercial_terms, *derivative_terms]
        full_name = (
            f"Creative Commons {'-'.join(CC_TERMS[term] for term in terms)} {version}"
        )
        aliases[f"CC-{'-'.join(terms)}-{version}"] = (
            full_name,
            f"{full_name} International",
        )
    return aliases


def get_license_texts() -> list[tuple[str, str]]:
    """Return an (SPDX identifier, text) pair for each built-in licence text and notice."""
    regents_disclaimer = BSD_DISCLAIMER.replace("COPYRIGHT HOLDERS", "REGENTS").replace(
        "COPYRIGHT HOLDER", "REGENTS"
    )
    university_clause = BSD_NO_ENDORSEMENT.replace("copyright holder", "University")
    texts = [
        ("MIT", MIT),
        ("MIT", f"MIT License\n{MIT}"),
        ("MIT", f"The MIT License (MIT)\n{MIT}"),
        ("ISC", ISC),
        ("ISC", f"ISC License\n{ISC}"),
        ("BSD-2-Clause", f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}"),
        ("BSD-2-Clause", f"BSD 2-Clause License\n{BSD_CONDITIONS}\n{BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{BSD_CONDITIONS}\n{BSD_NO_ENDORSEMENT}\n{BSD_DISCLAIMER}"),
        (
            "BSD-3-Clause",
            f"BSD 3-Clause License\n{BSD_CONDITIONS}\n{BSD_NO_ENDORSEMENT}\n{BSD_DISCLAIMER}",
        ),
        (
            "BSD-3-Clause",
            f"{BSD_CONDITIONS}\n{university_clause}\n{regents_disclaimer}",
        ),
        ("Apache-2.0", APACHE_HEADER),
        ("GPL-2.0-or-later", GPL_HEADER.format(2)),
        ("GPL-3.0-or-later", GPL_HEADER.format(3)),
        ("MPL-2.0", MPL_HEADER),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    for identifier, aliases in {**LICENSE_ALIASES, **_build_cc_aliases()}.items():
        texts.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        for name, suffix in product((identifier, *aliases), ("", " License")):
            texts.append((identifier, f"Licensed under {name}{suffix}"))
    return texts
