"""Full-text, notice and tag templates for common licenses, named by SPDX identifier."""

from pathlib import Path
from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must include every word in ``required``.

    ``whole`` marks a full license text, which also matches documents that quote only part of it.
    """

    license: str
    category: str
    text: str
    required: str = ""
    whole: bool = False


# Creative Commons licenses as (abbreviation, full name, category).
_CC_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# GNU licenses as (SPDX identifier, family keyword, version).
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""

# Licenses whose full text is bundled in this directory, without the "how to apply" sections.
_LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")
_FULL_TEXT_LICENSES = {
    PERMISSIVE: "Apache-2.0 Artistic-1.0-Perl CC0-1.0",
    COPYLEFT: """GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0
                 MPL-1.1 MPL-2.0""",
}

_FULL_TEXT_TEMPLATES = tuple(
    LicenseTemplate(
        spdx_id,
        category,
        (_LICENSE_TEXTS_DIR / f"{spdx_id}.txt").read_text("utf-8"),
        whole=True,
    )
    for category, spdx_ids in _FULL_TEXT_LICENSES.items()
    for spdx_id in spdx_ids.split()
)

_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        "Apache",
    ),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the MIT License", "MIT"),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"""{_BSD_CLAUSES}
        Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
        "endorse",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal", "CC0"),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    *(
        LicenseTemplate(spdx_id, COPYLEFT, notice, f"GNU {family} {version}")
        for spdx_id, family, version in _GNU_LICENSES
        for notice in (
            f"licensed under the GNU {family} General Public License, version {version}",
            f"""free software: you can redistribute it and/or modify it under the terms of the GNU
            {family} General Public License as published by the Free Software Foundation, either
            version {version} of the License, or (at your option) any later version.""",
        )
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-{version}", category, notice, required)
        for abbreviation, full_name, category in _CC_LICENSES
        for version in _CC_VERSIONS
        for notice, required in (
            (
                f"Licensed under CC {abbreviation} {version}",
                f"CC {abbreviation} {version}",
            ),
            (
                f"Creative Commons {full_name} {version}",
                f"Commons {full_name} {version}",
            ),
        )
    ),
)

_SPDX_TEMPLATES = tuple(
    LicenseTemplate(
        spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
    )
    for spdx_id, category in dict(
        template[:2] for template in (*_FULL_TEXT_TEMPLATES, *_NOTICE_TEMPLATES)
    ).items()
)

TEMPLATES = (
    *_FULL_TEXT_TEMPLATES,
    *_NOTICE_TEMPLATES,
    *_SPDX_TEMPLATES,
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"
    ),
)
