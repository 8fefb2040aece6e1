"""The notices by which common licences are stated.

Words in braces tell a notice from its relatives and must stand as given.
"""

from __future__ import annotations

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:")
_MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial "
    'portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR '
    "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
    "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
    "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
    "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
    "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
    "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:")
_BSD_TERMS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or "
    "promote products derived from this software} without specific prior written permission.")
_BSD_REST = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE.")
_APACHE = (
    'Licensed under {the Apache License, Version 2.0} (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
    "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
    "limitations under the License.")
_PROGRAM = "This program is free software: you can redistribute it and/or modify it under the terms of"
_PUBLISHED = "as published by the Free Software Foundation, either"
_LATER = "or (at your option) any later version."
_NO_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
_MPL = (
    "This Source Code Form is subject to the terms of {the Mozilla Public License, v. 2.0}. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
_UNLICENSE = (
    "{This is free and unencumbered software released into the public domain}. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
    "binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize "
    "copyright laws, the author or authors of this software dedicate any and all copyright interest in the "
    "software to the public domain. We make this dedication for the benefit of the public at large and to the "
    "detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in "
    "perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "
    '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
    "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
    "this software for any purpose, including commercial applications, and to alter it and redistribute it "
    "freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; "
    "you must not claim that you wrote the original software. If you use this software in a product, an "
    "acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source "
    "versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. "
    "This notice may not be removed or altered from any source distribution.")
_BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
    "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
    "permit third-parties to whom the Software is furnished to do so, all subject to the following:")


def _gnu(name: str, version: str) -> tuple[str, str]:
    """The grant that files of a GNU licence carry, alone and with the disclaimer after it."""
    grant = f"{_PROGRAM} {{the {name}}} {_PUBLISHED} {{version {version} of the License}}, {_LATER}"
    return grant, f"{grant} {_NO_WARRANTY} See the {name} for more details."


def _short(*names: str) -> tuple[str, ...]:
    """The usual ways to name a licence in a sentence."""
    before = ("under", "under the", "under a", "under an", "terms of the")
    one_word = ("licensed under", "released under", "distributed under", "available under", *before[1:])
    return tuple(f"{b} {name}" for name in names for b in (before if " " in name else one_word))


def _spdx(*ids: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {i}" for i in ids)


def _gnu_short(name: str, short: str, version: str) -> tuple[str, ...]:
    return (*_short(f"{name} version {version}", f"{name} v{version}", f"{name} {version}", f"{short} version {version}",
                    f"{short} v{version}", f"{short} {version}", f"{short}v{version}", f"GNU {short} version {version}",
                    f"GNU {short} v{version}", f"GNU {short} {version}", f"GNU {short}v{version}"),
            f"terms of version {version} of the {name}", *_spdx(f"{short}-{version}"))


def _creative_commons(kind: str, name: str, version: str) -> tuple[str, ...]:
    return (*_short(f"CC {kind} {version}", f"Creative Commons {name} {version}",
                    f"Creative Commons {name} License {version}", f"Creative Commons {name} International {version}"),
            f"creativecommons.org/licenses/{kind}/{version}", f"{name} {version} International",
            *_spdx(f"CC-{kind}-{version}"))


_GPL, _LGPL, _AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Affero "))
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

LICENSES: dict[str, tuple[str, ...]] = {
    "MIT": (f"{_MIT_GRANT} {_MIT_REST}", _MIT_GRANT, "MIT License Copyright",
            *_short("MIT License", "MIT Licence"), *_spdx("MIT")),
    "ISC": (_ISC, "ISC License Copyright", *_short("ISC License", "ISC Licence"), *_spdx("ISC")),
    # Any BSD licence begins with the grant; the complete notices tell which one it is.
    "BSD": (_BSD_GRANT, *_short("BSD License", "BSD Licence")),
    "BSD-2-Clause": (f"{_BSD_GRANT} {_BSD_TERMS.removesuffix('with the distribution.')}"
                     f"{{with the distribution. THIS SOFTWARE}}{_BSD_REST.removeprefix('THIS SOFTWARE')}",
                     *_short("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"), *_spdx("BSD-2-Clause")),
    "BSD-3-Clause": (f"{_BSD_GRANT} {_BSD_TERMS} {_BSD_NAMES} {_BSD_REST}",
                     *_short("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"), *_spdx("BSD-3-Clause")),
    "Apache-2.0": (_APACHE, "Apache License Version 2.0, January 2004",
                   *_short("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0",
                           "Apache-2.0 License", "Apache Software License 2.0", "Apache Software License, Version 2.0"),
                   *_spdx("Apache-2.0")),
    "GPL-2.0": (*_gnu(_GPL, "2"), f"{_GPL} Version 2, June 1991", *_gnu_short(_GPL, "GPL", "2")),
    "GPL-3.0": (*_gnu(_GPL, "3"), f"{_GPL} Version 3, 29 June 2007", *_gnu_short(_GPL, "GPL", "3")),
    "LGPL-2.1": (*_gnu(_LGPL, "2.1"), f"{_LGPL} Version 2.1, February 1999", *_gnu_short(_LGPL, "LGPL", "2.1")),
    "LGPL-3.0": (*_gnu(_LGPL, "3"), f"{_LGPL} Version 3, 29 June 2007", *_gnu_short(_LGPL, "LGPL", "3")),
    "AGPL-3.0": (*_gnu(_AGPL, "3"), f"{_AGPL} Version 3, 19 November 2007", *_gnu_short(_AGPL, "AGPL", "3")),
    "MPL-2.0": (_MPL, "Mozilla Public License Version 2.0 1. Definitions",
                *_short("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                        "Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0 License"), *_spdx("MPL-2.0")),
    "EPL-2.0": _short("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0",
                      "Eclipse Public License, Version 2.0", "EPL 2.0") + _spdx("EPL-2.0"),
    "BSL-1.0": (_BOOST, *_short("Boost Software License"), *_spdx("BSL-1.0")),
    "Zlib": (_ZLIB, *_short("zlib License", "zlib/libpng License"), *_spdx("Zlib")),
    "Unlicense": (_UNLICENSE, "This is free and unencumbered software released into the public domain",
                  *_short("Unlicense"), *_spdx("Unlicense")),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0",
                *_short("CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"), *_spdx("CC0-1.0")),
} | {f"CC-{kind}-{version}": _creative_commons(kind, name, version)
     for kind, name in _CC.items() for version in ("3.0", "4.0")}
