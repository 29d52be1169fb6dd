"""Wordings by which texts name or grant a licence."""

#: SPDX identifier -> how the licence is named in running text.
NAMES = {
    "MIT": ["MIT License", "MIT license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Revised BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
}

#: Creative Commons terms and how they are written out; each has the versions below.
COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Words in licence names that do not tell one licence from another.
SHARED_WORDS = {"license", "public", "general", "version", "international", "generic", "unported", "universal", "domain", "dedication", "by"}

#: Sentences that put a work under a named licence.
MENTIONS = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
]

#: SPDX identifier -> grants that give the terms themselves.
GRANTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution."
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


#: Header of source files under a GNU licence: what is licensed, the licence's name and its version.
GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
#: SPDX identifier -> name and version in the header.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}


def license_names() -> dict[str, list[str]]:
    """How every licence is named in running text."""
    names = {spdx: list(known) for spdx, known in NAMES.items()}
    for spdx, (name, version) in GNU_LICENSES.items():
        names.setdefault(spdx, [f"{name}, version {version}"])
    for code, terms in COMMONS_TERMS.items():
        for version, scope in COMMONS_VERSIONS.items():
            full = f"Creative Commons {terms} {version}"
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"{full} {scope} License", f"{full} License"]
    return names


def license_wordings() -> dict[str, list[str]]:
    """All wordings of every licence: its grants and each mention with each name."""
    wordings = {spdx: list(texts) for spdx, texts in GRANTS.items()}
    for spdx, (name, version) in GNU_LICENSES.items():
        wordings[spdx] = [GNU_HEADER.format(work, name, version) for work in ("program", "library")]
    for spdx, names in license_names().items():
        wordings.setdefault(spdx, []).extend(mention.format(name) for mention in MENTIONS for name in names)
    return wordings
