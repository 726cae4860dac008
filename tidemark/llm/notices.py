"""Templates of the notices by which texts state their license.

A template is a license, the words of a notice, and its telling phrases: those
that set the license apart from its neighbours, such as its version.
"""

from __future__ import annotations

from itertools import product

Template = tuple[str, ...]


def naming(license: str, *names: str) -> list[Template]:
    """Sentences that put a text under a license by one of its names."""
    leads = ("Licensed under the", "Released under the", "Licensed under", "Released under")
    # In longer sentences another verb, or no article, still leaves enough words.
    return [(license, f"{lead} {name}", name) for name in names for lead in leads[:1 if len(name.split()) > 2 else 4]]


def gnu(short: str, kind: str, version: str) -> list[Template]:
    """Notices of one version of a GNU license, alone or with all later ones."""
    full, license = f"GNU {kind} Public License", f"{short}-{version if '.' in version else version + '.0'}"
    names = [f"{name} {form}{version}" for name in (full, f"{full} {short}", f"GNU {short}", short) for form in ("version ", "v", "")]
    names += [f"version {version} of the {full}", f"{short}v{version}"]
    header = f"This program is free software: you can redistribute it and/or modify it under the terms of the {full}"
    issued = "as published by the Free Software Foundation"
    stated, later = f"version {version} of the License", "any later version"
    return [
        *naming(license, *names),
        *naming(f"{license}-or-later", *(f"{name} {more}" for name in names for more in ("or later", "or any later version", "or at your option any later version"))),
        (license, f"{header} {issued}, {stated}", full, stated),
        (license, f"{header} version {version} {issued}", f"{full} version {version}"),
        (f"{license}-or-later", f"{header} {issued}, either {stated}, or (at your option) {later}", full, stated, later),
    ]


def creative_commons() -> list[Template]:
    """All six licenses in all versions, by full and by short name."""
    spelled = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share-Alike"],
               "ND": ["NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivs"]}
    out = []
    for parts, version in product(("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        license, area = f"CC-{parts}-{version}", {"3.0": "Unported ", "4.0": "International "}.get(version, "")
        out.append((license, f"Licensed under CC {parts} {version}", f"CC {parts} {version}"))
        for words in product(*(spelled[part] for part in parts.split("-"))):
            name = f"Creative Commons {'-'.join(words)} {version}"
            out.append((license, f"Licensed under a {name} {area}License", name))
            out.append((license, f"You accept and agree to be bound by the terms and conditions of this {name} {area}Public License", name))
    return out


def versions(short: str, full: str, *numbers: str) -> list[Template]:
    return [notice for number in numbers for notice in naming(
        f"{short}-{number}", *(f"{name} {form}{number}" for name in (full, f"{full} {short}", short) for form in ("version ", "v", "v. ", "")))]


def titled(license: str, title: str, *rest: str) -> Template:
    """The opening of a license's own text, which is too long to compare whole."""
    return (license, " ".join((title, *rest)), title)


BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
 the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
 conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
 list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ADVERTS = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
 This product includes software developed by the"""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
 derived from this software without specific prior written permission."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
 documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
 to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
 whom the Software is furnished to do so"""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

TEMPLATES: list[Template] = [
    *naming("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    *naming("Apache-1.1", "Apache Software License, Version 1.1", "Apache License, Version 1.1", "Apache License 1.1"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
     "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""", "Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License", "MIT"),
    ("MIT", "Licensed under the MIT License", "MIT"),
    *naming("MIT-0", "MIT No Attribution License", "MIT-0 License"),
    ("MIT", f"""{MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be
     included in all copies or substantial portions of the Software.""", "this permission notice shall be included"),
    ("MIT-0", f"{MIT_GRANT}. The software is provided", "furnished to do so. The software is provided"),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
     the following conditions are met"""),
    *gnu("GPL", "General", "1"), *gnu("GPL", "General", "2"), *gnu("GPL", "General", "3"),
    *gnu("LGPL", "Library General", "2"), *gnu("LGPL", "Lesser General", "2.1"), *gnu("LGPL", "Lesser General", "3"),
    *gnu("AGPL", "Affero General", "3"),
    *((short, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
     Public License as published by the Free Software Foundation""", f"GNU {kind} Public License")
      for short, kind in (("GPL", "General"), ("LGPL", "Lesser General"), ("LGPL", "Library General"), ("AGPL", "Affero General"))),
    *((f"MPL-{version}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}",
       f"Mozilla Public License, {form}{version}") for version in ("1.0", "1.1", "2.0") for form in ("v. ", "version ", "")),
    *creative_commons(),
    # The conditions of BSD licenses contain each other; what follows them tells which it is.
    ("BSD-2-Clause", f"{BSD_CONDITIONS} This software is provided by", "with the distribution. This software is provided"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} 3. {BSD_NAMES}", "Neither the name", "used to endorse or promote products"),
    ("BSD-4-Clause", f"{BSD_CONDITIONS} {BSD_ADVERTS} 4. {BSD_NAMES}", "All advertising materials mentioning"),
    *naming("BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    *naming("BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    *naming("BSD", "BSD License"),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", f"{ISC_GRANT}. The software is provided", "hereby granted. The software is provided"),
    *naming("ISC", "ISC License"),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
     publish, use, compile, sell, or distribute this software""", "free and unencumbered software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    *naming("Unlicense", "Unlicense"),
    *naming("CC0-1.0", "CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to", "waived all copyright and related or neighboring rights"),
    titled("CC0-1.0", "CC0 1.0 Universal", "Statement of Purpose"),
    titled("CC0-1.0", "CC0 1.0 Universal", "Creative Commons Corporation is not a law firm"),
    *versions("EPL", "Eclipse Public License", "1.0", "2.0"),
    *((f"EPL-{number}", f"This program and the accompanying materials are made available under the terms of the {name}", name)
      for number in ("1.0", "2.0") for form in ("v", "v. ", "version ", "") for name in (f"Eclipse Public License {form}{number}",)),
    *(titled(f"EPL-{number}", f"Eclipse Public License - v {number}", "The accompanying program is provided under the terms of this")
      for number in ("1.0", "2.0")),
    *versions("MPL", "Mozilla Public License", "1.0", "1.1", "2.0"),
    *versions("CDDL", "Common Development and Distribution License", "1.0", "1.1"),
    *versions("EUPL", "European Union Public Licence", "1.1", "1.2"),
    *versions("GFDL", "GNU Free Documentation License", "1.1", "1.2", "1.3"),
    *versions("OFL", "SIL Open Font License", "1.0", "1.1"),
    *versions("Artistic", "Artistic License", "1.0", "2.0"),
    *versions("BSL", "Boost Software License", "1.0"),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
     accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
     transmit the Software""", "any person or organization obtaining a copy"),
    *naming("Zlib", "zlib License"),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
     it and redistribute it freely, subject to the following restrictions""", "alter it and redistribute it freely"),
    titled("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((f"MPL-{number}", f"""The contents of this file are subject to the Mozilla Public License Version {number} (the "License"); you may
     not use this file except in compliance with the License""", f"Mozilla Public License Version {number}") for number in ("1.0", "1.1")),
    titled("Artistic", "The Artistic License Preamble", "The intent of this document is to state the conditions"),
    titled("MPL-1.1", "Mozilla Public License Version 1.1", "1. Definitions"),
    titled("MPL-2.0", "Mozilla Public License Version 2.0", "1. Definitions"),
    titled("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    titled("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    titled("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    titled("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    titled("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    titled("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    titled("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    titled("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    titled("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
]
