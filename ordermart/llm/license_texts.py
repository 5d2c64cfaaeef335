"""Known licence texts and notices by SPDX identifier.

The texts are the licences' own public wording. Short ones stand here, without copyright lines, as scans
ignore them; long ones are files of the folder `licenses`, named by identifier.
"""

from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: The same without its only condition.
ZERO_BSD = ISC.replace("provided that the above copyright notice and this permission notice appear in\nall copies", "", 1)

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: The clause that makes the three-clause licence of the one with two.
NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

"""
BSD_3_CLAUSE = BSD_2_CLAUSE.replace("THIS SOFTWARE IS", NO_ENDORSEMENT + "THIS SOFTWARE IS", 1)

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.
3. This notice may not be removed or altered from any source distribution."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org/>"""

BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties
to whom the Software is furnished to do so, all subject to the following:

The copyright notices in the Software and this entire statement, including the above license grant, this
restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and
all derivative works of the Software, unless such copies or derivative works are solely in the form of
machine-executable object code generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE
COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""

#: Ends the terms of some licences; advice on how to apply them may follow and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def long_texts() -> list[tuple[str, str]]:
    """Identifier and text of the licences in files: whole, and their terms alone with and without the closing line."""
    found = []
    for file in sorted(files(__package__).joinpath("licenses").iterdir(), key=lambda file: file.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        found += [(name, text), (name, terms + end), (name, terms)]
    return found


#: Identifier and text; several texts may stand for one licence.
KNOWN_TEXTS = [
    ("MIT", MIT),
    ("ISC", ISC),
    ("0BSD", ZERO_BSD),
    ("BSD-2-Clause", BSD_2_CLAUSE),
    ("BSD-3-Clause", BSD_3_CLAUSE),
    ("Zlib", ZLIB),
    ("Unlicense", UNLICENSE),
    ("BSL-1.0", BOOST),
    ("Apache-2.0", APACHE_NOTICE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *long_texts(),
]

#: A canonical line that only names a short licence, as its files may begin.
TITLE = (
    "^(the )?((mit|isc|expat|zlib|(new |modified |revised |simplified )?bsd|bsd [23] clause|[23] clause bsd)"
    "( (new|modified|revised|simplified))?) license( (mit|isc|expat|[23] clause))?$"
)

#: Parts of canonical texts that differ between copies of one licence: a phrase that such texts hold, a pattern, and
#: what it counts as. These are the names of those who give the licence, the marks of its list, addresses, and wordings
#: that licences have had in turn.
VARIABLE_PARTS = [
    ("neither the name", "neither the names? of .{1,200}? nor the names? of (its |their |the |any |other )*contributors", "neither the name of the copyright holder nor the names of its contributors"),
    ("software is provided by", "software is provided by .{1,200}? as is ", "software is provided by the copyright holders and contributors as is "),
    ("in no event shall", "in no event shall .{1,200}? be liable", "in no event shall the copyright holders be liable"),
    ("redistributions", " ([1-3a-c]|i{1,3}|o) (?=redistributions (of|in) |neither the name )", " "),
    ("name of the author may not", "(?<= )([3c] )?the name of the author may not be used", "neither the name of the copyright holder nor the names of its contributors may be used"),
    ("including the next paragraph", " including the next paragraph", ""),
    ("sub license", "sub license", "sublicense"),
    ("modify and or distribute", "modify and or distribute", "modify and distribute"),
    ("free software foundation", "write to the free software foundation inc|see http www gnu org licenses", "write to the free software foundation"),
    ("free software foundation", "moe ghoul", "ty coon"),
    ("free software foundation", " http fsf org(?= )", ""),
    ("free software foundation", "gnu org philosophy why", "gnu org licenses why"),
    ("free software foundation", " (51 franklin|59 temple|675 mass) .{1,60}? [0-9]{5}( [0-9]{4})?( usa)?", ""),
]

#: Spellings that licence texts use for one another: British or variant first, then what it counts as.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("sublicence", "sublicense"),
    ("copyright owner", "copyright holder"),
    ("noncommercial", "non commercial"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("merchantibility", "merchantability"),
    ("per cent", "percent"),
    ("whilst", "while"),
    ("https", "http"),
]
