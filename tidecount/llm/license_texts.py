"""Texts by which licenses are recognized, under each license's public identifier.

Short licenses stand here with their whole text, long ones with their whole notice and the title of their text. A word
marked with ``=`` tells versions or variants apart and has to stand in a text. Variants have notices of the same shape, so
that of two that fit, the right one has more words in common.
"""

from __future__ import annotations

from collections import defaultdict

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to
deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute
this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions
that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We
make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt
act of relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
<http://unlicense.org/>
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted%s.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR
IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising
from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not
claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software. This notice may not be removed or altered from any source distribution.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. %s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ADVERTISING = "All =advertising materials mentioning features or use of this software must display the following =acknowledgement: This product includes software developed by the organization."
_ENDORSE = "Neither the name of the copyright holder nor the names of its contributors may be used to =endorse or =promote products derived from this software without specific prior written permission."
_APACHE = """
Licensed under the Apache License, Version =2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a
copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
_APACHE_REST = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.
"""
_MPL_1 = """
The contents of this file are subject to the Mozilla Public License Version =1.1 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an
"AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights and limitations
under the License.
"""
_MPL_2 = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. =2.0. If a copy of the MPL was not distributed with this file, You
can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU %s as published by the Free Software Foundation,
either version =%s of the License, or (at your option) any later version.
"""
_GNU_REST = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU %s for more details. You should have received a copy of the GNU %s along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
_GNU_NAMES = {
    "GPL": ["General Public License"],
    "LGPL": ["=Lesser General Public License", "=Library General Public License"],
    "AGPL": ["=Affero General Public License"],
}
#: Versions of each, with the date in the title of the text.
_GNU_VERSIONS = {
    "GPL": {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"},
    "LGPL": {"2.0": "June 1991", "2.1": "February 1999", "3.0": "29 June 2007"},
    "AGPL": {"1.0": "March 2002", "3.0": "19 November 2007"},
}
_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}


def _notices() -> dict[str, tuple[str, ...]]:
    out: dict[str, list[str]] = defaultdict(list)
    named = {"MIT": ["=MIT"], "ISC": ["=ISC"], "Zlib": ["=zlib"], "Apache-2.0": ["Apache =2.0"], "BSD-2-Clause": ["BSD =2-Clause", "=Simplified BSD"], "BSD-3-Clause": ["BSD =3-Clause", "=New BSD", "=Modified BSD", "=Revised BSD"], "BSD-4-Clause": ["BSD =4-Clause"]}
    for license, names in named.items():
        for name in names:
            out[license] += [f"Released under the {name} License.", f"Licensed under the {name} License."]
    out["MIT"].append(_MIT)
    out["ISC"] += [_ISC % ", provided that the above =copyright notice and this permission notice appear in all copies", "ISC License " + _ISC % ", provided that the above =copyright notice and this permission notice appear in all copies"]
    out["0BSD"].append(_ISC % "")
    out["Zlib"].append(_ZLIB)
    out["Unlicense"] += [_UNLICENSE, "This is free and unencumbered software released into the public domain.", "Released under the =Unlicense license.", "Released under =The =Unlicense."]
    out["BSD-2-Clause"].append(_BSD % "")
    out["BSD-3-Clause"].append(_BSD % _ENDORSE)
    out["BSD-4-Clause"].append(_BSD % f"{_ADVERTISING} {_ENDORSE}")
    out["Apache-2.0"] += ["Licensed under the =Apache License, Version =2.0.", _APACHE, _APACHE + _APACHE_REST, "Apache License Version =2.0, January 2004 http://www.apache.org/licenses/"]
    for version, notice in (("1.1", _MPL_1), ("2.0", _MPL_2)):
        out[f"MPL-{version}"] += [notice, f"Licensed under the =Mozilla Public License, version ={version}.", f"Licensed under the =Mozilla Public License ={version}.", f"=Mozilla Public License Version ={version}"]
    for family, names in _GNU_NAMES.items():
        for version, date in _GNU_VERSIONS[family].items():
            license, short = f"{family}-{version}", version.removesuffix(".0")
            for written in sorted({version, short}):
                out[license] += [f"Licensed under the ={family}v{written} license.", f"Licensed under the ={family}-{written} license.", f"Licensed under the ={family} version ={written}."]
                for name in names:
                    for opening in ("This work is licensed under the", "Licensed under the"):
                        out[license] += [f"{opening} GNU {name}, version ={written}.", f"{opening} GNU {name} =v{written}.", f"{opening} GNU {name} ={written}."]
                    out[license] += [_GNU % (name, written), _GNU % (name, written) + _GNU_REST % (name, name)]
            out[license] += [f"GNU {name} Version ={short}, {date}" for name in names]
    for parts in ("BY", "BY SA", "BY NC", "BY ND", "BY NC SA", "BY NC ND"):
        code, name = parts.replace(" ", "-"), "-".join(_CC_PARTS[x] for x in parts.split())
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            out[f"CC-{code}-{version}"] += [
                f"Licensed under CC ={code} ={version}.",
                f"Licensed under =CC-{code} ={version}.",
                f"Licensed under =CC-{code}-{version}.",
                f"Licensed under a Creative Commons ={name} ={version} {kind} License.",
                f"This work is licensed under the Creative Commons ={name} ={version} {kind} License. To view a copy of this license, visit http://creativecommons.org/licenses/{code.lower()}/{version}/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
                f"Creative Commons ={name} ={version} {kind} Public License",
            ]
    out["CC0-1.0"] += [
        "Licensed under =CC0 =1.0.",
        "Released into the public domain under =CC0.",
        "=CC0 =1.0 =Universal",
        "To the extent possible under law, the author has =waived all copyright and related or neighboring rights to this work.",
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty. You should have received a copy of the =CC0 Public Domain Dedication along with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.",
    ]
    return {license: tuple(dict.fromkeys(notices)) for license, notices in out.items()}


NOTICES = _notices()
