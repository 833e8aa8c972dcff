"""Licence notice templates used to train the classifier and confirm its predictions."""

UNKNOWN = "unknown"

# Common names and SPDX identifiers for each licence family.
LICENSE_ALIASES = {
    "MIT": ["MIT", "Expat"],
    "Apache": ["Apache", "Apache-2.0", "Apache Software"],
    "BSD": ["BSD", "BSD-3-Clause", "BSD-2-Clause", "3-Clause BSD", "2-Clause BSD"],
    "ISC": ["ISC"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public"],
    "LGPL": ["LGPL", "LGPLv3", "GNU LGPL", "GNU Lesser General Public"],
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public"],
    "MPL": ["MPL", "Mozilla Public"],
    "EPL": ["EPL", "Eclipse Public"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "public-domain": ["CC0", "Unlicense"],
}

# Templates for short notices that cite a licence by name.
CITATION_TEMPLATES = [
    "licensed under the {}",
    "released under the {}",
    "distributed under the {}",
    "available under the {}",
    "under the {} License",
    "under the terms of the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Distinctive sentences from the licence texts and their standard headers.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache": [
        'Apache License, Version 2.0 (the "License"); you may not use this file except in compliance',
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "GPL": [
        "redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "LGPL": [
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "AGPL": [
        "redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "released into the public domain",
        "dedicated to the public domain",
        "work is in the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file is strictly prohibited",
    ],
}

# Prefixes and suffixes that do not change the meaning of a citation.
NOTICE_PREFIXES = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "Content is",
    "Copyright (c) 2020.",
]
NOTICE_SUFFIXES = [
    "",
    "License.",
    "License, version 3.",
    "License, Version 2.0.",
    "4.0.",
    "4.0 International License.",
]

# Negative examples that resemble a notice. The mention templates also name a licence.
MENTION_TEMPLATES = ["We compared {} with others.", "What is the {}?", "{}"]
HARD_NEGATIVES = [
    "You need a driving license.",
    "The doctor is licensed to practise.",
    "The prisoner was released under guard.",
    "The general public has all rights.",
    "All seats are reserved.",
    "The source code of this software is available.",
    "Permission was granted to use the public domain name.",
    "See the terms of use for details.",
]


def templates() -> list[tuple[str, str]]:
    """Return (family, notice) pairs for every passage and every combination of alias and citation template."""
    citations = [
        (family, template.format(alias))
        for family, aliases in LICENSE_ALIASES.items()
        for alias in aliases
        for template in CITATION_TEMPLATES
    ]
    return citations + [
        (family, passage)
        for family, passages in PASSAGES.items()
        for passage in passages
    ]


def get_negative_examples() -> list[str]:
    """Return texts that must not match a known licence. ``{}`` is a placeholder for an unlisted licence name."""
    mentions = [
        template.format(alias)
        for aliases in LICENSE_ALIASES.values()
        for alias in aliases
        for template in MENTION_TEMPLATES
    ]
    return [*CITATION_TEMPLATES, *mentions, *HARD_NEGATIVES]
