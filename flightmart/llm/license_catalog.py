"""Catalog of licence names and notice text used to train the classifier and validate its predictions."""

UNKNOWN = "unknown"

# Common licence names for each family, before version suffixes are added.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT licensed", "Expat License"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"],
    "ISC": ["ISC License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ],
    "AGPL": ["GNU Affero General Public License", "AGPL"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "EPL": ["Eclipse Public License", "EPL-2.0"],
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
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
}

# Clauses from standard notices that identify a family without using any of the names above.
LICENSE_CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
        "Proprietary and confidential",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

# Licence notice templates. The placeholder is filled with the licence name and version.
NOTICE_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This project is licensed under a {} license",
    "Text is available under the {} and additional terms may apply",
    "Use of this source code is governed by the {} that can be found in the LICENSE file",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
    "Licensed under the {} and you may not use this file except in compliance with the License",
    "Copyright 2020 the authors. All rights reserved. Published under the {}",
]
VERSION_SUFFIXES = [
    "",
    "",
    ", version 2",
    ", version 3",
    ", Version 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    " v2 or later",
]

# Examples of the unknown class: licences outside the families above, and hard negatives with overlapping vocabulary.
OTHER_LICENSE_NAMES = [
    "Artistic License",
    "Boost Software License",
    "Open Font License",
    "Open Government Licence",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Server Side Public License",
    "End User License Agreement",
    "commercial license",
    "same license",
    "following conditions",
]
NEGATIVE_EXAMPLES = [
    "He lost his driving license for a year",
    "The bar is licensed to sell beer and wine",
    "A fishing licence is required on all public waters",
    "The museum is open to the general public free of charge",
    "She studied at MIT and later taught there",
    "Er kam mit dem Zug und sie fuhr mit",
    "The Apache lived in the south-west",
    "The engine has 250 cc and is cooled by air",
    "All seats in the front row are reserved",
    "Human rights apply to all people without exception",
    "The new version of the software was released in May",
    "Ask your parents for permission to use the car",
    "The tax leads to a redistribution of income",
    "The House of Commons found a creative answer",
    "The eclipse was seen by a large public",
    "Smoking is strictly prohibited in any part of this building",
    "Keep a copy of this file, as it is confidential",
    "This domain is dedicated to the work of the authors",
    "It was on the table that the map is, and they are to be with it for a day or from then on",
    "De la ville et des champs, los libros y las casas que en el, das ist nicht von den",
]
