"""Built-in catalogue of full licence texts, standard file headers and one-line notices.

Licences are keyed by SPDX identifier and use their published wording.
Long licences are stored verbatim in the `long_licenses` directory, one `<id>.txt` file each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources
from itertools import product

RIGHTS_RESERVED = "All rights reserved."

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.

"""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software"""
_MIT_DISCLAIMER = """.

The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but without any warranty; without
even the implied warranty of merchantability or fitness for a particular purpose. See the {name} for
more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""
# GPL v2 and its header include the FSF's postal address, which has changed over time.
_FSF_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
_GPL_2_HEADER = _GNU_HEADER.format(
    name="GNU General Public License", version=2
).replace(
    "see\n<https://www.gnu.org/licenses/>",
    f"write to the Free Software Foundation, Inc.,\n{_FSF_ADDRESSES[0]}",
)
# Copies are often truncated here, before the appendix on how to apply the licence.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Full text for short licences, or the standard file header for long ones.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "as is" basis, without warranties or conditions of any kind, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version=3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + _MIT_DISCLAIMER,
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors be liable for any claim, damages or other liability,
whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
software or the use or other dealings in the software.

For more information, please refer to <https://unlicense.org/>""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no
event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.""",
}

# Names used for each licence in notices and titles.
NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ),
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "MIT-0": ("MIT No Attribution",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License",),
}

# The parts of a notice such as "This work is licensed under the MIT License".
SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
VERBS = ("licensed", "released", "distributed", "available")
ARTICLES = ("", "a", "the", "the terms of the")

# Some copies omit the blank lines between numbered list items, and some also the one before item 1.
_LIST_GAP_PATTERNS = (r"\n(?=\n[2-9]\. )", r"\n(?=\n[1-9]\. )")


def load_long_texts() -> dict[str, str]:
    """Load the full text of each long licence, keyed by SPDX identifier."""
    license_dir = resources.files(__package__) / "long_licenses"
    names = sorted(
        file.name for file in license_dir.iterdir() if file.name.endswith(".txt")
    )
    return {
        name.removesuffix(".txt"): (license_dir / name).read_text("utf-8")
        for name in names
    }


def _expand_fsf_addresses(text: str) -> list[str]:
    return sorted(
        {text.replace(_FSF_ADDRESSES[0], address) for address in _FSF_ADDRESSES}
    )


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield `(license_id, text)` for every text variant in the catalogue."""
    yield "LicenseRef-all-rights-reserved", RIGHTS_RESERVED
    for license_id, text in load_long_texts().items():
        for body in _expand_fsf_addresses(text):
            yield license_id, body
            terms, end_marker, _ = body.partition(_END_OF_TERMS)
            if end_marker:
                yield license_id, terms + end_marker
    gpl2_headers = [
        ("GPL-2.0", header) for header in _expand_fsf_addresses(_GPL_2_HEADER)
    ]
    for license_id, body in [*TEXTS.items(), *gpl2_headers]:
        for title, rights_notice in product(
            ("", *NAMES[license_id]), ("", RIGHTS_RESERVED)
        ):
            yield license_id, f"{title}\n{rights_notice}\n{body}"
        for pattern in _LIST_GAP_PATTERNS:
            if re.search(pattern, body):
                yield license_id, re.sub(pattern, "", body)
    for license_id, names in NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for *prefix, article, name in product(
            SUBJECTS, VERBS, ARTICLES, (license_id, *names)
        ):
            # With whitespace removed, "a GPLv3" would collide with "AGPLv3".
            if article != "a" or name.endswith("License"):
                yield license_id, " ".join([*prefix, "under", article, name])
