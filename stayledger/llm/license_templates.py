"""Standard licence texts and notice templates, keyed by SPDX identifier."""

from __future__ import annotations

# Indicates that no rights are granted, although many open-source licences also start with it.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Marks a work as proprietary, regardless of how its components are licensed.
PROPRIETARY = "LicenseRef-Proprietary"

# Common formats for one-sentence licence notices.
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under {}",
    "This project is licensed under the {}",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {}
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {name} for more details."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# (SPDX identifier, name, version, date in the title) for each GNU licence.
_GNU_FAMILY = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_templates(
    spdx_id: str, names: list[str], *texts: str
) -> tuple[str, list[str]]:
    notices = [notice.format(name) for name in names for notice in _NOTICE_FORMATS]
    return spdx_id, [f"SPDX-License-Identifier: {spdx_id}", *notices, *texts]


def _build_gnu_templates(
    spdx_id: str, name: str, version: str, date: str
) -> tuple[str, list[str]]:
    title = f"{name}, version {version}"
    header = _GNU.format(name=name, version=version)
    return _build_templates(spdx_id, [title], f"{title}, {date}", header)


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, list[str]]:
    names = [f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License"]
    return _build_templates(f"CC-{code}-4.0", names)


TEMPLATES: dict[str, list[str]] = dict(
    [
        _build_templates("MIT", ["MIT License"], _MIT),
        _build_templates("ISC", ["ISC License"], _ISC),
        _build_templates("BSD-2-Clause", ["BSD 2-Clause License"], _BSD.format("")),
        _build_templates(
            "BSD-3-Clause", ["BSD 3-Clause License"], _BSD.format(_BSD_THIRD_CLAUSE)
        ),
        _build_templates(
            "Apache-2.0",
            ["Apache License, Version 2.0"],
            "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
            _APACHE,
        ),
        _build_templates("MPL-1.1", ["Mozilla Public License, Version 1.1"]),
        _build_templates("MPL-2.0", ["Mozilla Public License, Version 2.0"], _MOZILLA),
        _build_templates("Unlicense", ["Unlicense"], _UNLICENSE),
        _build_templates("CC0-1.0", ["CC0 1.0", "Creative Commons CC0 1.0 Universal"]),
        *(_build_gnu_templates(*spec) for spec in _GNU_FAMILY),
        *(
            _build_creative_commons_templates(*spec)
            for spec in _CREATIVE_COMMONS.items()
        ),
        (
            RIGHTS_RESERVED,
            ["All rights reserved", "Copyright (c). All rights reserved"],
        ),
        (PROPRIETARY, ["Proprietary and confidential", "This software is proprietary"]),
    ]
)
