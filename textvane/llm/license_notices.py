"""Notice templates used to train the licence classifier and to validate its predictions.

A template is a single phrase, or an ordered sequence of phrases separated by `` ... ``, which matches a few extra words.
"""

PROPRIETARY = "proprietary"
GAP = " ... "

# Common names for each family of public licences.
_LICENSE_NAMES = {
    "MIT": ("the MIT License", "the terms of the MIT license"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "the BSD License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the terms of the GNU General Public License",
        "the GNU GPL",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the AGPL",
    ),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "Available under",
)

# Header fields that contain an SPDX identifier, and the identifiers for each family.
_HEADER_FIELDS = ("SPDX-License-Identifier:", "License:")
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Opening clauses of the full licence texts and standard headers.
_GNU_HEADER = "is free software; you can redistribute it and/or modify it under the terms of ... the GNU {}General Public License"
_OPENING_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "GPL": (_GNU_HEADER.format(""),),
    "LGPL": (_GNU_HEADER.format("Lesser "), _GNU_HEADER.format("Library ")),
    "AGPL": (_GNU_HEADER.format("Affero "),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}

# Titles of the full licence texts.
_TITLES = {
    "Apache": ("Apache License ... Version 2.0, January 2004",),
    "MPL": ("Mozilla Public License Version 2.0", "Mozilla Public License Version 1.1"),
    "GPL": (
        "GNU General Public License ... February 1989",
        "GNU General Public License ... June 1991",
        "GNU General Public License ... 29 June 2007",
    ),
    "LGPL": (
        "GNU Library General Public License ... June 1991",
        "GNU Lesser General Public License ... February 1999",
        "GNU Lesser General Public License ... 29 June 2007",
    ),
    "AGPL": ("GNU Affero General Public License ... 19 November 2007",),
    "public-domain": ("CC0 1.0 Universal",),
}

NOTICES: dict[str, tuple[str, ...]] = {
    family: (
        *(prefix + GAP + name for prefix in _NOTICE_PREFIXES for name in names),
        *(
            field + GAP + identifier
            for field in _HEADER_FIELDS
            for identifier in _SPDX_IDENTIFIERS[family]
        ),
        *(
            _HEADER_FIELDS[-1] + GAP + name.removeprefix("the ").removeprefix("a ")
            for name in names
        ),
        *_OPENING_CLAUSES.get(family, ()),
        *_TITLES.get(family, ()),
    )
    for family, names in _LICENSE_NAMES.items()
} | {
    PROPRIETARY: (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    )
}

# Boilerplate that often precedes a notice, regardless of family.
PREAMBLES = (
    "Copyright (c) the authors.",
    "Copyright the authors. All rights reserved.",
    "This program",
    "This file",
)

# Terms that negate a grant, and patterns that mention a licence without granting it.
NEGATIONS = ("not", "never", "no longer", "isn't", "cannot be", "not be")
MENTIONS = (
    "such as {}",
    "is compatible with {}",
    "You should have received a copy of {}",
    "use {} instead",
    "See {} for more details",
    "Other software is covered by {}",
    "Unlike {}, it is short",
)

# Sentences that resemble a notice but grant none of the licences above.
HARD_NEGATIVES = (
    *(
        f"{prefix} the {name} License, version 2.0"
        for prefix in _NOTICE_PREFIXES
        for name in ("Vendor", "Vendor Public")
    ),
    *(
        f"{prefix} {terms}"
        for prefix in _NOTICE_PREFIXES
        for terms in ("the terms of a separate agreement", "a commercial license")
    ),
    *(f"{field} LicenseRef-Vendor" for field in _HEADER_FIELDS),
    "GNU Free Documentation License Version 1.3",
    "Permission is granted to copy, distribute and/or modify it under the terms of the GNU Free Documentation License",
    "You need a license to drive on a public road",
    "The general public may use the building free of charge",
    "They studied at MIT and later ran an Apache server on BSD",
    "Version 2.0 of the GNU compiler was released under pressure",
    "All seats are reserved, and the rights of passengers are protected",
    "Permission to land was granted without restriction",
    "The creative work of the commons was published by a foundation",
)
