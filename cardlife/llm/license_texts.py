"""Notices by which texts state their license."""

from __future__ import annotations

#: License id and the names it goes by in notices.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
PHRASES = [
    "Licensed under the {}",
    "Licensed under {}",
    "Licensed under a {}",
    "Released under the {}",
    "Distributed under the {}",
    "Available under the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
]
#: Lines that name a license by its id.
ID_LINES = ["SPDX-License-Identifier: {}", "License: {}"]
#: Program, license and version of the notices that the GNU licenses ask for.
GNU = {
    "GPL-1.0": ("program", "General", "1"),
    "GPL-2.0": ("program", "General", "2"),
    "GPL-3.0": ("program", "General", "3"),
    "LGPL-2.1": ("library", "Lesser General", "2.1"),
    "LGPL-3.0": ("library", "Lesser General", "3"),
    "AGPL-3.0": ("program", "Affero General", "3"),
}
GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Longer notices, word for word, and the first lines of full license texts.
NOTICES = {
    "Apache-2.0": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
    ],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software"
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software."
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"
    ],
    # both BSD licenses begin alike; the third clause tells them apart
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ],
    "BSD-3-Clause": [
        "may be used to endorse or promote products derived from this software without specific prior written permission"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
}


def license_templates() -> list[tuple[str, str]]:
    """``(license id, notice)`` for every phrase with every name, id lines, the GNU notices and the longer ones."""
    short = [(key, phrase.format(name)) for key, names in NAMES.items() for name in names for phrase in PHRASES]
    ids = sorted({*NAMES, *NOTICES} - {"BSD"})
    short += [(key, line.format(key)) for key in ids for line in ID_LINES]
    short += [(key, GNU_NOTICE.format(*words)) for key, words in GNU.items()]
    return short + [(key, text) for key, texts in NOTICES.items() for text in texts]
