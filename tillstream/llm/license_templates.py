"""Default notice templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. A match must contain all ``key_words``; list the rarest first."""

    license: str
    key_words: str
    text: str


# SPDX identifier, keywords and common name of each license detected in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "mit", "the MIT License"),
    ("ISC", "isc", "the ISC License"),
    ("Apache-2.0", "apache 2", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "bsd 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3", "the BSD 3-Clause License"),
    ("MPL-2.0", "mozilla 2", "the Mozilla Public License, Version 2.0"),
    ("GPL-2.0", "gnu 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "gnu 3", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "lesser 2 1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "lesser 3", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "affero 3", "the GNU Affero General Public License, version 3"),
    (
        "GFDL-1.3",
        "gnu documentation 3",
        "the GNU Free Documentation License, Version 1.3",
    ),
    ("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "cc by 4", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "cc sa 4", "CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "cc nd 4", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "cc nc 4", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "cc nc sa 4", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "cc nc nd 4", "CC BY-NC-ND 4.0"),
)

# Standard header and grant text of each license.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    *(
        Template(spdx_id, keywords, f"{verb} under {name}")
        for spdx_id, keywords, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released", "Distributed")
    ),
    Template("GPL-2.0", "gnu 2", _GNU_HEADER.format("General", "2")),
    Template("GPL-3.0", "gnu 3", _GNU_HEADER.format("General", "3")),
    Template("LGPL-2.1", "lesser 2 1", _GNU_HEADER.format("Lesser General", "2.1")),
    Template("LGPL-3.0", "lesser 3", _GNU_HEADER.format("Lesser General", "3")),
    Template("AGPL-3.0", "affero 3", _GNU_HEADER.format("Affero General", "3")),
    Template("BSD-2-Clause", "redistribution", _BSD_CLAUSES),
    Template("BSD-3-Clause", "endorse", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template("MIT", "hereby", _MIT_GRANT),
    Template("ISC", "hereby", _ISC_GRANT),
    Template("Apache-2.0", "apache 2", _APACHE_HEADER),
    Template("MPL-2.0", "mozilla 2", _MPL_HEADER),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
)
