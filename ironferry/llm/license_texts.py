"""Default training data for the licence classifier: licence notices and negative examples."""

UNKNOWN = "unknown"

# Common names for each licence family. Version numbers do not affect classification.
LICENSE_NAMES = {
    "agpl": [
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
        "Apache-2.0",
    ],
    "bsd": [
        "the BSD License",
        "the BSD 3-Clause License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "cc-by": ["a Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "cc-by-nc": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "a Creative Commons Attribution Non-Commercial License",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ],
    "cc-by-nd": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "cc-by-sa": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ],
    "gpl": [
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPLv3",
    ],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPLv3",
    ],
    "mit": ["the MIT License", "the Expat license", "MIT"],
    "mpl": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "public-domain": [
        "the CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "the Unlicense",
    ],
}

# Common phrases that grant a licence by name.
GRANT_TEMPLATES = [
    "Available under {}.",
    "Distributed under the terms of {}.",
    "License: {}",
    "Licensed under {}.",
    "Published under {}.",
    "Released under {}.",
    "SPDX-License-Identifier: {}",
    "This project is licensed under {}.",
    "This work is licensed under {}.",
]

_GNU_NOTICE = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version."""

# Standard notices published by licence stewards, plus common rights-reserved statements.
NOTICES = {
    "agpl": [_GNU_NOTICE.format("program", "Affero General Public License")],
    "apache": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "gpl": [_GNU_NOTICE.format("program", "General Public License")],
    "lgpl": [_GNU_NOTICE.format("library", "Lesser General Public License")],
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    ],
    "mpl": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# Licence families ordered from most restrictive to most permissive.
FAMILIES_BY_STRICTNESS = "proprietary cc-by-nc cc-by-nd agpl gpl cc-by-sa lgpl mpl cc-by apache bsd mit public-domain".split()
# Words that negate a subsequent grant, and words that restrict a licence.
NEGATIONS = "formerly longer neither never nor not previously t".split()
RESTRICTIONS = "affero commercial lesser nc nd noderivatives noderivs noncommercial sa sharealike".split()

# Licences outside the supported families. Their grants are labelled unknown.
OTHER_LICENSE_NAMES = [
    "a custom license",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License, version 2.0",
    "the ISC License",
    "the Open Font License",
    "the same license",
    "the zlib License",
]

# Hard negatives: ordinary sentences that share vocabulary with licence notices.
NON_LICENSE_SENTENCES = [
    "A copy of the report was distributed to any person who asked for one.",
    "All rooms are reserved for the conference, and all seats in the hall are taken.",
    "All of the source files can be found in the project folder.",
    "Die Rechte der Mieter wurden gestärkt, und alle waren zufrieden.",
    "He studied at MIT and later worked on free software for the public library.",
    "Her driving license was found under the seat.",
    "Human rights are protected under the terms of the international treaty.",
    "Los derechos de todos los niños son importantes.",
    "Permission was granted to use the hall free of charge.",
    "She is a licensed nurse who works under the supervision of a doctor.",
    "The Apache helicopter landed near the base.",
    "The creative team met on the commons to discuss the attribution of the painting.",
    "The domain name is available to the general public.",
    "The gnu is a large antelope that lives in herds.",
    "The novel was published under a pen name and released in 1994.",
    "The prisoner was released under an amnesty.",
    "The software foundation published version 2.0 of the program, with or without documentation.",
    "This form is subject to change without prior written notice.",
    "This is a confidential matter, and no part of it may be discussed.",
    "This work is in progress and has been dedicated to my parents.",
    "Tous les droits de douane ont été payés.",
    "Version 3 of the library fixes a fault in version 2.1, and 4.0 will follow later.",
    "You may not use this door except in an emergency; smoking is strictly prohibited.",
]


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every known notice."""
    grants = [
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    return grants + [
        (family, " ".join(text.split()))
        for family, texts in NOTICES.items()
        for text in texts
    ]


def negative_examples() -> list[tuple[str, str]]:
    """Return examples of the unknown class, in the same format as ``templates``."""
    grants = [
        grant.format(name) for name in OTHER_LICENSE_NAMES for grant in GRANT_TEMPLATES
    ]
    return [(UNKNOWN, text) for text in grants + NON_LICENSE_SENTENCES]
