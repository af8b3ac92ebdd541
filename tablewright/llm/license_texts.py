"""Notice templates for common public licenses, with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. A match must include every distinguishing word in ``key``."""

    license: str
    key: str
    text: str


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_NOTICES = (
    "This work is licensed under the {name} Public License, version {version}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the {name} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version.""",
)

# Identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General", "2"),
    ("GPL-3.0", "GNU General", "3"),
    ("LGPL-2.1", "GNU Lesser General", "2.1"),
    ("LGPL-3.0", "GNU Lesser General", "3"),
    ("AGPL-3.0", "GNU Affero General", "3"),
)

# Abbreviations and full names of the Creative Commons license terms.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("MIT", "MIT License", "Released under the MIT License."),
    Template("MIT", "sublicense charge", _MIT_GRANT),
    Template("ISC", "permission fee", _ISC_GRANT),
    Template("BSD-2-Clause", "redistributions binary", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause", "redistributions endorse", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"
    ),
    Template(
        "Apache-2.0", "Apache 2.0", "Licensed under the Apache License, Version 2.0."
    ),
    Template("Apache-2.0", "Apache 2.0", _APACHE_HEADER),
    Template("MPL-2.0", "Mozilla 2.0", _MOZILLA_HEADER),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    Template("CC0-1.0", "CC0", "Dedicated to the public domain under CC0 1.0."),
    Template(
        "LicenseRef-All-Rights-Reserved", "all rights reserved", "All rights reserved."
    ),
    *(
        Template(
            identifier, f"{name} {version}", notice.format(name=name, version=version)
        )
        for identifier, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        Template(
            f"CC-{short_name}-{version}",
            f"{name} {version}",
            f"Licensed under {name} {version}.",
        )
        for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
