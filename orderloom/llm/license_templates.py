"""The default templates for licence scans: standard notices and short licence texts, by SPDX id.

Long licences are matched by title. Other templates, such as full texts, can be passed to the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

_LICENSE_NAMES = {
    "0BSD": ("the Zero-Clause BSD License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "Artistic-2.0": ("the Artistic License 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "BUSL-1.1": ("the Business Source License 1.1",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0"),
    "CDDL-1.0": ("the Common Development and Distribution License (CDDL) Version 1.0",),
    "Elastic-2.0": ("the Elastic License 2.0",),
    "EPL-1.0": ("the Eclipse Public License 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "EUPL-1.2": ("the European Union Public Licence v. 1.2",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License Version 1.1",),
    "MPL-2.0": ("the Mozilla Public License Version 2.0",),
    "ODbL-1.0": ("the Open Database License (ODbL)",),
    "PSF-2.0": ("the Python Software Foundation License Version 2",),
    "SSPL-1.0": ("the Server Side Public License, version 1",),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
}
_GRANT_PHRASES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
)

_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
}
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation, either version {} of the License, or"
    " (at your option) any later version."
)

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution. {} This software is provided by the copyright holders and"
    ' contributors "as is" and any express or implied warranties, including, but not limited to,'
    " the implied warranties of merchantability and fitness for a particular purpose are"
    " disclaimed. In no event shall the copyright holder or contributors be liable for any direct,"
    " indirect, incidental, special, exemplary, or consequential damages (including, but not"
    " limited to, procurement of substitute goods or services; loss of use, data, or profits; or"
    " business interruption) however caused and on any theory of liability, whether in contract,"
    " strict liability, or tort (including negligence or otherwise) arising in any way out of the"
    " use of this software, even if advised of the possibility of such damage."
)
_NO_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)

_LICENSE_TEXTS = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "as is" basis,'
        " without warranties or conditions of any kind, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", _BSD_TEXT.format("")),
    ("BSD-3-Clause", _BSD_TEXT.format(_NO_ENDORSEMENT_CLAUSE)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " http://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _generate_templates() -> Iterator[tuple[str, str]]:
    names = dict(_LICENSE_NAMES)
    for license_id, (family, version, date) in _GNU_LICENSES.items():
        title = f"GNU {family} License"
        names[license_id] = (f"the {title}, version {version}",)
        yield license_id, f"{title} Version {version}, {date}"
        if family.endswith("Public"):
            yield license_id, _GNU_NOTICE.format(title, version)
        for suffix in ("only", "or-later"):
            yield license_id, f"SPDX-License-Identifier: {license_id}-{suffix}"
    for variant in _CC_VARIANTS:
        variant_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, jurisdiction in _CC_VERSIONS.items():
            title = (
                f"a Creative Commons {variant_name} {version} {jurisdiction} License"
            )
            names[f"CC-{variant}-{version}"] = (f"CC {variant} {version}", title)
    for license_id, aliases in names.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in aliases:
            yield license_id, name
            yield from ((license_id, grant.format(name)) for grant in _GRANT_PHRASES)
    yield from _LICENSE_TEXTS


TEMPLATES = tuple(_generate_templates())
