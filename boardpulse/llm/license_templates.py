"""Text templates used to detect licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources
from typing import NamedTuple

# A bare reservation of rights. Any license granted in the same file takes precedence over it.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    license: str
    text: str
    # Whether this is the full license text, which is only compared with entire license files.
    whole: bool = False
    # For title templates: similar licenses whose full-text matches are discarded if this title matches.
    rules_out: tuple[str, ...] = ()


# Common phrasings of a short license notice.
NOTICE_FORMATS = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
)

# Common names of licenses outside the GNU and Creative Commons families.
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
}

# Apache license files often have other text appended, in which case only this title matches.
APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)

# GNU licenses as (name, version, date in the title).
GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version {} of the License, or (at "
    "your option) any later version."
)

# Creative Commons license variants, their versions and what their abbreviations stand for.
CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. "
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed. In no event shall the copyright holder "
    "or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the "
    "possibility of such damage."
)

# Standard headers, and the grants of licenses that are usually quoted in full.
STANDARD_TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def load_full_texts() -> dict[str, str]:
    """Load the full license texts bundled in ``license_texts``, keyed by SPDX identifier."""
    texts_dir = resources.files(__package__) / "license_texts"
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in sorted(texts_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".txt")
    }


def build_standard_templates() -> list[LicenseTemplate]:
    """Build full-text, title, short notice, SPDX tag and header templates for common licenses."""
    license_names = dict(LICENSE_NAMES)
    full_texts = load_full_texts()

    def build_title_template(
        spdx: str, text: str, similar_licenses: Iterable[str]
    ) -> LicenseTemplate:
        """Build a title template that rules out ``similar_licenses`` if ``spdx`` has no full text."""
        return LicenseTemplate(
            spdx, text, rules_out=() if spdx in full_texts else tuple(similar_licenses)
        )

    templates = [LicenseTemplate(*entry) for entry in STANDARD_TEXTS.items()]
    templates.append(LicenseTemplate("Apache-2.0", APACHE_TITLE))
    templates += [LicenseTemplate(*entry, whole=True) for entry in full_texts.items()]
    for spdx, (name, version, date) in GNU_LICENSES.items():
        family = spdx.partition("-")[0]
        license_names[spdx] = (f"{name}, version {version}", f"GNU {family} v{version}")
        templates.append(LicenseTemplate(spdx, GNU_HEADER.format(name, version)))
        templates.append(
            build_title_template(
                spdx, f"{name} Version {version}, {date}", GNU_LICENSES
            )
        )
    cc_licenses = [spdx for spdx in full_texts if spdx.startswith("CC-")]
    for variant in CC_VARIANTS:
        variant_name = " ".join(CC_TERMS[term] for term in variant.split("-"))
        for version, scope in CC_VERSIONS.items():
            spdx, title = f"CC-{variant}-{version}", f"{variant_name} {version} {scope}"
            license_names[spdx] = (
                f"Creative Commons {title} License",
                f"CC {variant} {version}",
            )
            if version == "3.0":
                title = title.replace("NoDerivatives", "NoDerivs")
            templates.append(build_title_template(spdx, title, cc_licenses))
    for spdx, aliases in license_names.items():
        templates.append(LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}"))
        templates.append(
            build_title_template(
                spdx, aliases[0], cc_licenses if spdx.startswith("CC-") else ()
            )
        )
        templates += [
            LicenseTemplate(spdx, fmt.format(name))
            for name in aliases
            for fmt in NOTICE_FORMATS
        ]
    return templates
