"""Texts of common licences and their notices, as they appear in source files and articles.

A ``line`` names a licence in one sentence, an ``identifier`` by its SPDX short
name, a ``notice`` stands at the head of a file. Whole licences lie in
``licenses/``; what follows their terms (how to apply them) is left out.
"""

from importlib.resources import files

TEMPLATES = {
    "Apache-2.0 line": "Licensed under the Apache License, Version 2.0.",
    "MIT line": "Released under the MIT License.",
    "GPL-3.0 line": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 line": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "GPL-3.0 notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU General Public License for more details."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
}

_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GPL_NOTICE = TEMPLATES["GPL-3.0 notice"]

TEMPLATES |= {
    "All rights reserved": "All rights reserved.",
    "Some rights reserved": "Some rights reserved.",
    "No reproduction": (
        "No part of this publication may be reproduced, stored in a retrieval system, or transmitted in any form or by "
        "any means, electronic, mechanical, photocopying, recording or otherwise, without the prior written permission "
        "of the publisher."
    ),
    "Public domain line": "This work has been released into the public domain.",
    "CC0-1.0 notice": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must "
        "not claim that you wrote the original software. If you use this software in a product, an acknowledgment in "
        "the product documentation would be appreciated but is not required. 2. Altered source versions must be "
        "plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not "
        "be removed or altered from any source distribution."
    ),
    "MIT text": (
        TEMPLATES["MIT"] + ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
        "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "BSD-2-Clause text": TEMPLATES["BSD"] + _BSD_DISCLAIMER,
    "BSD-3-Clause text": (
        TEMPLATES["BSD"] + " Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
        + _BSD_DISCLAIMER
    ),
    "GPL-2.0 notice": _GPL_NOTICE.replace("version 3", "version 2"),
    "LGPL-2.1 notice": _GPL_NOTICE.replace("version 3", "version 2.1")
    .replace("GNU General", "GNU Lesser General")
    .replace("program", "library"),
    "LGPL-3.0 notice": _GPL_NOTICE.replace("GNU General", "GNU Lesser General"),
    "AGPL-3.0 notice": _GPL_NOTICE.replace("GNU General", "GNU Affero General"),
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0."
    ),
    "EPL-2.0 notice": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"
    ),
}


def _version(number: str) -> str:
    return "|".join(f"{before}{number}" for before in ("version ", "v", "v ", "License ", "GPL "))


#: Phrases that tell a licence and its version from others with much the same
#: wording; one of the spellings between bars has to be there.
NAMED_BY = {
    "All rights reserved": ("All rights reserved",),
    "Some rights reserved": ("Some rights reserved",),
    "Public domain line": ("public domain",),
    "Apache-2.0 line": ("Apache", "2.0|v2.0|v2"),
    "Apache-2.0 notice": ("Apache License", "2.0|v2.0|v2"),
    "MIT line": ("MIT",),
    "GPL-3.0 line": ("GNU General Public License|GNU GPL", _version("3")),
    "GPL-2.0 notice": ("GNU General Public License", _version("2")),
    "GPL-3.0 notice": ("GNU General Public License", _version("3")),
    "LGPL-2.1 notice": ("GNU Lesser General Public License", _version("2.1")),
    "LGPL-3.0 notice": ("GNU Lesser General Public License", _version("3")),
    "AGPL-3.0 notice": ("GNU Affero General Public License", _version("3")),
    "MPL-2.0 notice": ("Mozilla Public License", "2.0"),
    "EPL-2.0 notice": ("Eclipse Public License", "2.0"),
    "BSD-3-Clause text": ("Neither the name|The name",),
}

for _name, _title, _number in (
    ("Apache", "Apache License", ""),
    ("GPL", "GNU General Public License", ""),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("LGPL", "GNU Lesser General Public License", ""),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL", "GNU Free Documentation License", ""),
    ("MPL-1.1", "Mozilla Public License", "1.1"),
    ("MPL-2.0", "Mozilla Public License", "2.0"),
    ("EPL-1.0", "Eclipse Public License", "1.0"),
    ("EPL-2.0", "Eclipse Public License", "2.0"),
    ("BSL-1.0", "Boost Software License", "1.0"),
    ("Artistic", "Artistic License", ""),
    ("BSD", "BSD License", ""),
    ("BSD-2-Clause", "BSD 2-Clause License", ""),
    ("BSD-3-Clause", "BSD 3-Clause License", ""),
    ("ISC", "ISC License", ""),
):
    TEMPLATES[f"{_name} line"] = f"Licensed under the {_title}{_number and f', version {_number}'}."
    NAMED_BY[f"{_name} line"] = (_title, _version(_number)) if _number else (_title,)

for _name, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _number, _reach in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        _id = f"CC-{_name}-{_number}"
        TEMPLATES[_id] = f"This work is licensed under a Creative Commons {_title} {_number} {_reach} License."
        NAMED_BY[_id] = (f"Creative Commons {_title} {_number}",)
        TEMPLATES[f"{_id} line"] = f"Licensed under CC {_name} {_number}."
        NAMED_BY[f"{_id} line"] = (f"CC {_name} {_number}",)

for _name in (
    "Apache-2.0 MIT ISC Zlib Unlicense BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 "
    "MPL-2.0 EPL-2.0 BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0"
).split():
    TEMPLATES[f"{_name} identifier"] = f"SPDX-License-Identifier: {_name}"
    NAMED_BY[f"{_name} identifier"] = (f"Identifier: {_name}",)

for _name, _title in {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0": "Artistic License",
    "CC0-1.0": "CC0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}.items():
    _text = files(__package__).joinpath("licenses", f"{_name}.txt").read_text("utf-8")
    for _end in ("END OF TERMS AND CONDITIONS", "ADDENDUM: How to use", "EXHIBIT A -", "Exhibit A - Source", "The End"):
        _text = _text.partition(_end)[0]
    TEMPLATES[_name] = _text.strip(' \t\n\f"-')
    NAMED_BY[_name] = (_title,)
