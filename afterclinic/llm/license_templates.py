"""Default phrases and templates for the license scanner. Labels follow unversioned SPDX names."""

from __future__ import annotations

from typing import NamedTuple


class LicenseText(NamedTuple):
    """A text snippet that identifies the license `label`."""

    label: str
    text: str


# License names, matched as exact word sequences.
PHRASES = (
    LicenseText("gpl", "GNU General Public License"),
    LicenseText("apache", "Apache License"),
    LicenseText("cc-by", "CC BY"),
    LicenseText("mit", "MIT License"),
)

# Titles, standard notices and distinctive sentences of public licenses, plus all-rights-reserved
# statements. Sentences shared by related licenses are omitted to avoid cross-license matches.
_TEMPLATE_TEXTS = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "No part of this publication may be reproduced, stored in a retrieval system, or"
        " transmitted in any form or by any means",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ],
    "bsl": ["Distributed under the Boost Software License"],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ],
    "epl": ["the Eclipse Public License"],
    "gfdl": [
        "GNU Free Documentation License",
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
    ],
    "gpl": ["the GNU General Public License"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
    ],
    "mpl": [
        "the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "odbl": ["the Open Database License"],
    "ofl": ["SIL Open Font License"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely",
    ],
}
TEMPLATES = tuple(
    LicenseText(label, text)
    for label, texts in _TEMPLATE_TEXTS.items()
    for text in texts
)
