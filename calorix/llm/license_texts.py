"""Wording of common licence notices, by SPDX identifier; several wordings may name one licence."""

from collections.abc import Iterable, Iterator
from itertools import product

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

TITLES = (
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-4-Clause", "BSD 4-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("ISC", "ISC License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("Zlib", "zlib License"),
)

OPENINGS = ("Licensed under", "This work is licensed under")

GNU = (
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
)


def gnu_notices() -> Iterator[tuple[str, str]]:
    """Short mentions and file headers, for one version and for later ones too."""
    for short, title, versions in GNU:
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            licence = f"GNU {title} Public License"
            change = f"This program is free software: you can redistribute it and/or modify it under the terms of the {licence}"
            for opening, called in product(OPENINGS, (licence, f"GNU {short}")):
                mention = f"{opening} the {called}, version {version}"
                yield name, mention
                yield f"{name}-or-later", f"{mention} or later"
                yield f"{name}-or-later", f"{mention} or any later version"
            yield name, f"{change} version {version} as published by the Free Software Foundation."
            yield name, f"{change} as published by the Free Software Foundation, version {version} of the License."
            yield f"{name}-or-later", (
                f"{change} as published by the Free Software Foundation, either version {version} of the License, or (at "
                "your option) any later version."
            )


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    """Short and long names of each kind and version, with compound words written either way."""
    compounds = {
        "BY": ["Attribution"], "NC": ["NonCommercial", "Non Commercial"], "SA": ["ShareAlike", "Share Alike"],
        "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"],
    }
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{kind}-{version}"
            yield name, f"Licensed under CC {kind} {version}"
            for opening, *parts in product(OPENINGS, *(compounds[part] for part in kind.split("-"))):
                yield name, f"{opening} a Creative Commons {'-'.join(parts)} {version} International License"


def tags_and_short_names(names: Iterable[str]) -> Iterator[tuple[str, str]]:
    """The tag that source files carry, and the short names of GNU and Creative Commons licences."""
    for name in sorted(set(names)):
        yield name, f"SPDX-License-Identifier: {name}"
        family, _, rest = name.partition("-")
        if family.endswith("GPL"):
            yield name, f"under {name}"
            yield name, f"under the {name}"
            yield name, f"under the GNU {name}"
        elif family == "CC":
            yield name, f"CC {rest}"


TEXTS = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", f"{BSD} {NO_ENDORSEMENT}"),
    ("BSD-4-Clause", f"""{BSD} All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization. {NO_ENDORSEMENT}"""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""),
    ("MIT-0", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom
the Software is furnished to do so, all subject to the following:"""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions:"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    *((name, f"Licensed under the {title}") for name, title in TITLES),
    *gnu_notices(),
    *creative_commons_notices(),
)

NOTICES = (*TEXTS, *tags_and_short_names(name for name, _ in TEXTS))
