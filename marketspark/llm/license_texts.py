"""Texts of public licences and the notices by which works name their licence."""

from importlib.resources import files

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
BSD_CONDITIONS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n",
]
BSD_END = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(conditions: int, numbered: bool) -> str:
    marks = [f"{i}. " if numbered else "* " for i in range(1, conditions + 1)]
    return BSD_START + "".join(m + c for m, c in zip(marks, BSD_CONDITIONS)) + BSD_END


def _file(name: str) -> str:
    return files("marketspark.llm").joinpath("licenses", f"{name}.txt").read_text("utf-8")


#: Licence, file of its full text, and where its terms begin and end.  Titles, addresses and advice
#: on how to apply a licence differ between copies; the terms don't.
FILES = [
    ("Apache-2.0", "Apache-2.0", "1. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("BSD-3-Clause", "BSD", "Redistribution and use", None),
    ("CC0-1.0", "CC0-1.0", "Statement of Purpose", None),
    ("GPL-1.0", "GPL-1", "0. This License Agreement", "END OF TERMS AND CONDITIONS"),
    ("GPL-2.0", "GPL-2", "0. This License applies", "END OF TERMS AND CONDITIONS"),
    ("GPL-3.0", "GPL-3", "0. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.0", "LGPL-2", "0. This License Agreement", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.1", "LGPL-2.1", "0. This License Agreement", "END OF TERMS AND CONDITIONS"),
    ("LGPL-3.0", "LGPL-3", "0. Additional Definitions.", None),
    ("MPL-1.1", "MPL-1.1", "1. Definitions.", "EXHIBIT A"),
    ("MPL-2.0", "MPL-2.0", "1. Definitions", "Exhibit A - "),
    ("GFDL-1.2", "GFDL-1.2", "0. PREAMBLE", "ADDENDUM: How to use"),
    ("GFDL-1.3", "GFDL-1.3", "0. PREAMBLE", "ADDENDUM: How to use"),
    ("Artistic-1.0-Perl", "Artistic", "Preamble", "The End"),
]


def _terms(text: str, begin: str, end: str | None) -> str:
    text = text[text.index(begin):]
    return text[:text.index(end)] if end else text


#: Licences and notices of several lines, which are also found inside longer documents.
PASSAGES = [
    ("MIT", MIT),
    ("ISC", ISC),
    ("Apache-2.0", APACHE_NOTICE),
    *[(f"BSD-{n}-Clause", _bsd(n, numbered)) for n in (2, 3) for numbered in (True, False)],
    *[(name, _terms(_file(file), begin, end)) for name, file, begin, end in FILES],
]

#: Licence names (SPDX identifiers) and their texts or notices.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *[(name, _file(file)) for name, file, _, _ in FILES],
]
