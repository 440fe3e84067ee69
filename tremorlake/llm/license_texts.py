"""Reference texts of common public licences, keyed by SPDX identifier."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the author be liable for
any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with
the use or performance of this software."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

# Full texts, split into sections. Longer licences are read from files; see `licenses.read_license_texts`.
FULL_TEXTS = {
    "MIT": (_MIT_GRANT, _MIT_CONDITION, _MIT_DISCLAIMER),
    "MIT-0": (_MIT_GRANT, _MIT_DISCLAIMER),
    "BSD-2-Clause": (_BSD_GRANT, _BSD_DISCLAIMER),
    "BSD-3-Clause": (_BSD_GRANT, _BSD_ENDORSEMENT, _BSD_DISCLAIMER),
    "ISC": (_ISC_GRANT, _ISC_CONDITION, _ISC_DISCLAIMER),
    "0BSD": (_ISC_GRANT, _ISC_DISCLAIMER),
    "Zlib": (_ZLIB,),
}

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

# Standard header paragraphs or lines that declare a work's licence.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format(work="program", kind="", version="2"),
    "GPL-3.0-or-later": _GNU_HEADER.format(work="program", kind="", version="3"),
    "LGPL-2.1-or-later": _GNU_HEADER.format(
        work="library", kind="Lesser", version="2.1"
    ),
    "AGPL-3.0-or-later": _GNU_HEADER.format(work="program", kind="Affero", version="3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Licence aliases used in titles and one-line notices, in addition to the SPDX identifiers.
NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MIT-0": ("MIT No Attribution",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "Zlib": ("zlib License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPL-2.0",
        "GPLv2",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "GPL-2.0-or-later": ("GNU General Public License, version 2 or later",),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "Unlicense": (),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

# Phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = (
    "License:",
    "SPDX-License-Identifier:",
    *(
        f"{subject} {verb} under {article}"
        for subject in (
            "",
            "This work is",
            "This file is",
            "This code is",
            "This project is",
            "This software is",
        )
        for verb in ("licensed", "released", "distributed", "available")
        for article in ("", "a", "the", "the terms of the")
    ),
)
