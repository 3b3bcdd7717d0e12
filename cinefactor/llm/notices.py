"""Wording of license notices, by SPDX identifier where there is one.

``NAMES`` lists what short notices call a license; each name counts after
"under", with or without an article, and each identifier in an SPDX tag.
``PASSAGES`` are standard headers and characteristic passages of the license
texts, among them their titles.
"""

from __future__ import annotations

GNU = {"GPL": ("General Public License", ("1", "2", "3")), "LGPL": ("Lesser General Public License", ("2.1", "3")),
       "AGPL": ("Affero General Public License", ("3",))}

NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache 2 License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License", "terms of the MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "Common Development and Distribution License, Version 1.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public Licence, Version 1.2", "EUPL 1.2"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero License", "Creative Commons CC0 1.0 Universal License"],
}
PASSAGES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-3.0", "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "either version 2 of the License, or (at your option) any later version"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
                "this software to the public domain worldwide"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def all_notices() -> list[tuple[str, str]]:
    """Pairs of a license and a wording: the passages, short notices of every name, and SPDX tags."""
    names = {license: list(wordings) for license, wordings in NAMES.items()}
    found = list(PASSAGES)
    for short, (title, versions) in GNU.items():
        for version in versions:
            license = f"{short}-{version if '.' in version else version + '.0'}"
            names[license] = [f"{name}{by}{version}" for name in (f"GNU {title}", f"GNU {short}", short) for by in (" ", " version ", " v")]
            names[license] += [f"{short}v{version}", f"terms of the GNU {title} version {version}"]
            found.append((license, f"This work is licensed under the GNU {title}, version {version}"))
            for by in ("", "either "):
                found.append((license, f"GNU {title} as published by the Free Software Foundation, {by}version {version} of the License"))
            found.append((license, f"GNU {title} as published by the Free Software Foundation, either version {version} of the License, "
                                   "or (at your option) any later version"))
            found += [(license, f"SPDX-License-Identifier: {license}-{which}") for which in ("only", "or-later")]
    for short, title in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {title} {version}",
                                              f"Creative Commons {title} {version} International License"]
    for license, wordings in names.items():
        found.append((license, f"SPDX-License-Identifier: {license}"))
        found += [(license, f"under {article}{name}") for name in wordings for article in ("", "the ", "a ", "an ")]
    return list(dict.fromkeys(found))
