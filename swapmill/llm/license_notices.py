"""Common license notice templates and the labelled training paragraphs generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import product

UNKNOWN_LICENSE = "unknown"


def _build_creative_commons_names(code: str, terms: str) -> tuple[str, ...]:
    return (
        f"CC {code}",
        f"CC {code} 4.0",
        f"Creative Commons {terms}",
        f"Creative Commons {terms} License",
    )


# Names used in notices for each license family.
LICENSE_NAMES = {
    "MIT": ("MIT", "MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache-2.0",
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "3-Clause BSD License",
        "BSD-style license",
    ),
    "ISC": ("ISC", "ISC License"),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public License"),
    "LGPL": (
        "LGPL",
        "LGPLv3",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
    ),
    "AGPL": ("AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public License"),
    "MPL": ("MPL", "MPL-2.0", "Mozilla Public License"),
    "EPL": ("EPL", "EPL-2.0", "Eclipse Public License"),
    "Unlicense": ("Unlicense",),
    "CC0": (
        "CC0",
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "Creative Commons CC0",
    ),
    "CC-BY": _build_creative_commons_names("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_names("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_names("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_names("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_names(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_names(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
}

# Format strings for notices, with a placeholder for the license name.
NOTICE_FORMATS = (
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "Published under the {}.",
    "Available under the {}.",
    "Under the terms of the {}.",
    "Subject to the terms of the {}.",
    "Governed by the {}.",
    "This work is licensed under the {}.",
    "SPDX-License-Identifier: {}",
)

# Excerpts from the license texts and their standard headers.
LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms"
            f" of the GNU {variant}General Public License as published by the Free Software Foundation",
        )
        for family, variant in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0": ("has waived all copyright and related or neighboring rights to this work",),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Fictitious names, so that a notice format alone is not classified as a known license.
UNKNOWN_LICENSE_NAMES = (
    "Harbour License",
    "Orchard Public License",
    "Meadow Software License, Version 2.0",
    "Quill",
)

# Hard negatives: synthetic sentences that use license vocabulary but are not notices.
NEGATIVE_EXAMPLES = (
    "She renewed her driving license before the trip.",
    "The general public can visit the library free of charge.",
    "He studied software at MIT and published 3 papers on the subject.",
    "The Apache server was updated to version 2.4 without any modification.",
    "A gnu was released under the trees into the reserved area.",
    "Human rights are protected under the law of all 4 countries.",
    "The eclipse was visible under good conditions from 1.30 on.",
    "Creative work is available in the commons room on the following days.",
    "You can obtain a copy of the file from the foundation for a fee.",
    "Please cc the person above in writing and list the source of the code.",
    "Our program is governed by a board whose terms last 2 years.",
    "Mozilla distributed a new version with zero documentation.",
    "Copyright 2021 the authors; see the other files for details.",
    "Only a licensed doctor may give permission for this kind of use.",
)


def build_templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every known notice."""
    formatted_notices = [
        (family, notice_format.format(name))
        for family, names in LICENSE_NAMES.items()
        for notice_format, name in product(NOTICE_FORMATS, names)
    ]
    return formatted_notices + [
        (family, text) for family, texts in LICENSE_EXCERPTS.items() for text in texts
    ]


def generate_labelled_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield ``(family, text)`` for notices and negative examples, both verbatim and randomly augmented."""
    rng = random.Random(0)
    unknown_notices = [
        (UNKNOWN_LICENSE, notice_format.format(name))
        for notice_format, name in product(NOTICE_FORMATS, UNKNOWN_LICENSE_NAMES)
    ]
    fixed_texts = {text for texts in LICENSE_EXCERPTS.values() for text in texts} | set(
        NEGATIVE_EXAMPLES
    )
    for family, text in (
        build_templates()
        + unknown_notices
        + [(UNKNOWN_LICENSE, text) for text in NEGATIVE_EXAMPLES]
    ):
        yield family, text
        # Oversample texts that are not expanded through NOTICE_FORMATS, so they carry comparable weight.
        for _ in range(16 if text in fixed_texts else 3):
            words = text.split()
            if len(words) > 16:
                words = [word for word in words if rng.random() > 0.08]
            version = f"version {rng.randint(1, 4)}.{rng.randint(0, 1)}" * (
                rng.random() < 0.3
            )
            prefix, suffix = (
                rng.choice(NEGATIVE_EXAMPLES) * (rng.random() < 0.4) for _ in range(2)
            )
            yield family, " ".join([prefix, *words, version, suffix])
