"""Wording by which files declare common public licences."""

import re

# Licence identifier -> the names by which short notices call it.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# The verbs with which short notices begin.
OPENINGS = ["Licensed under", "Released under", "This work is licensed under"]

# The head of files under the GNU licences, and the paragraph that mostly follows it.
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
GNU_COPY = " You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
GNU_TITLE = """{name} Version {version}, {date} Free Software Foundation, Inc. {address} Everyone is permitted to copy and
distribute verbatim copies of this license document, but changing it is not allowed."""
GNU = {
    "GPL-2.0": {"name": "GNU General Public License", "version": "2", "date": "June 1991 Copyright (C) 1989, 1991",
                "address": "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"},
    "GPL-3.0": {"name": "GNU General Public License", "version": "3", "date": "29 June 2007 Copyright (C) 2007", "address": "<https://fsf.org/>"},
    "LGPL-3.0": {"name": "GNU Lesser General Public License", "version": "3", "date": "29 June 2007 Copyright (C) 2007", "address": "<https://fsf.org/>"},
}

# The grants of the MIT and ISC licences, which also stand without the disclaimer.
GRANTS = {
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

# Longer notices that stand at the head of files.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    **{licence: GNU_NOTICE.format(**words) for licence, words in GNU.items()},
    "ISC": GRANTS["ISC"] + """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": GRANTS["MIT"] + """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# How the full texts of longer licences begin.
TITLES = {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
REPRODUCTION, AND DISTRIBUTION""",
    **{licence: GNU_TITLE.format(**words) for licence, words in GNU.items()},
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that
creates, contributes to the creation of, or owns Covered Software.""",
}

# The phrases of a longer notice that other licences word differently.
PHRASES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["with the distribution. This software is provided"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from"],
    **{licence: [words["name"], f"version {words['version']}"] for licence, words in GNU.items()},
    "ISC": ["provided that the above copyright notice and this permission notice appear in all copies"],
    "MIT": ["copyright notice and this permission notice shall be included in all copies"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
}


def templates() -> list[tuple[str, str, list[str]]]:
    """``(licence, text, phrases)`` of every short and long notice; the phrases tell the licence from others."""
    names = [(licence, name) for licence, all_ in NAMES.items() for name in all_]
    names += [(licence, re.sub(",? [Vv]ersion", "", name)) for licence, name in names if "ersion" in name]
    short = [(licence, f"{opening} {name}.", [re.sub("^(the|a) | International License$", "", name)])
             for licence, name in names for opening in OPENINGS]
    long = [*NOTICES.items(), *GRANTS.items(), *((licence, NOTICES[licence] + GNU_COPY.format(**words)) for licence, words in GNU.items())]
    titles = [(licence, text, ["Mozilla Public License Version 2.0"] if licence == "MPL-2.0" else PHRASES[licence]) for licence, text in TITLES.items()]
    return short + [(licence, text, PHRASES[licence]) for licence, text in long] + titles
