"""Wordings by which licences are recognised: whole texts of the short licences,
and for the long ones their titles, the notices they ask authors to add, and the
usual phrases that name them."""

from __future__ import annotations

_MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in '
    "the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR '
    "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright "
    "notice and this permission notice appear in all copies."
)
_ISC_REST = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND '
    "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
    "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)
_BSD_TWO = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed "
    "by the organization."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without "
    "specific prior written permission."
)
_BSD_REST = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS "
    "OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_APACHE_1 = (
    " The end-user documentation included with the redistribution, if any, must include the following acknowledgment: This product includes software developed by "
    "the Apache Software Foundation (http://www.apache.org/). Alternately, this acknowledgment may appear in the software itself, if and wherever such third-party "
    'acknowledgments normally appear. The names "Apache" and "Apache Software Foundation" must not be used to endorse or promote products derived from this software '
    "without prior written permission. For written permission, please contact apache@apache.org. Products derived from this software may not be called \"Apache\", nor "
    'may "Apache" appear in their name, without prior written permission of the Apache Software Foundation.'
)
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of "
    "this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
    "freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original software. "
    "If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required. Altered source versions must be "
    "plainly marked as such, and must not be misrepresented as being the original software. This notice may not be removed or altered from any source distribution."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
    "software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
)

#: (identifier, text) of licences and notices with a wording of their own.
TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    ("ISC", _ISC_GRANT),
    ("ISC", _ISC_GRANT + _ISC_REST),
    ("BSD-2-Clause", _BSD_TWO),
    ("BSD-2-Clause", _BSD_TWO + _BSD_REST),
    ("BSD-3-Clause", _BSD_TWO + _BSD_NAMES),
    ("BSD-3-Clause", _BSD_TWO + _BSD_NAMES + _BSD_REST),
    ("BSD-4-Clause", _BSD_TWO + _BSD_ADVERTISING + _BSD_NAMES),
    ("BSD-4-Clause", _BSD_TWO + _BSD_ADVERTISING + _BSD_NAMES + _BSD_REST),
    ("Apache-1.1", _BSD_TWO + _APACHE_1),
    ("Zlib", _ZLIB),
    ("Unlicense", _UNLICENSE),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]

#: (identifier, name) of licences as they are referred to.
NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-4-Clause", "BSD 4-Clause License"),
    ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
]

#: Licence families of the GNU project: name, what their notices speak of, versions.
GNU = {
    "GPL": ("General Public License", "program", ("2", "3")),
    "LGPL": ("Lesser General Public License", "library", ("2.1", "3")),
    "AGPL": ("Affero General Public License", "program", ("3",)),
}
CREATIVE_COMMONS = {
    "": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives",
}


def known_wordings() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of all that is recognised."""
    wordings, names = list(TEXTS), list(NAMES)
    for code, (title, work, versions) in GNU.items():
        for version in versions:
            name = f"{code}-{version}" if "." in version else f"{code}-{version}.0"
            free = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
            by = "as published by the Free Software Foundation"
            wordings += [
                (f"{name}-or-later", f"{free} {by}, either version {version} of the License, or (at your option) any later version."),
                (f"{name}-only", f"{free} {by}; version {version} of the License."),
                (f"{name}-only", f"{free} version {version} {by}."),
            ]
            names += [(name, f"GNU {title}, version {version}"), (f"{name}-or-later", f"GNU {title}, version {version} or later")]
    for version in ("3.0", "4.0"):
        for code, words in CREATIVE_COMMONS.items():
            names.append((f"CC-BY{code}-{version}", f"CC BY{code} {version}"))
            wordings.append((f"CC-BY{code}-{version}", f"licensed under a Creative Commons Attribution{words} {version} International License"))
    for name, text in names:
        called = text if text.startswith("CC") else f"the {text}"
        wordings += [(name, f"{verb} under {called}.") for verb in ("Licensed", "Released", "This work is licensed")]
    for name in sorted({name for name, _ in wordings}):
        wordings.append((name, f"SPDX-License-Identifier: {name}"))
        if name.endswith("-or-later"):
            wordings.append((name, f"SPDX-License-Identifier: {name.removesuffix('-or-later')}+"))
    return wordings
