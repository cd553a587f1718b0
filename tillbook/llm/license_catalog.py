"""Licence families supported by the scanner, and training text for its classifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family's common ``names`` and ``clauses`` from its standard texts."""

    names: tuple[str, ...] = ()
    clauses: tuple[str, ...] = ()

    def notices(self) -> list[str]:
        """Generate a licence notice for each combination of name and notice template."""
        return [
            template.format(name)
            for name in self.names
            for template in NOTICE_TEMPLATES
        ]

    def templates(self) -> list[str]:
        """Return the match phrases. A paragraph must contain one to confirm a prediction."""
        phrases = [
            template.format(name) for name in self.names for template in MATCH_TEMPLATES
        ]
        return [*phrases, *self.clauses]


def _make_gnu_family(
    title: str, short_name: str, version: str, work_type: str
) -> LicenseFamily:
    return LicenseFamily(
        (
            f"GNU {title}",
            f"GNU {title}, version 3",
            f"GNU {short_name}",
            short_name,
            f"{short_name}-{version}",
        )
        + tuple(f"{short_name}v{major_version}" for major_version in (2, 3)),
        (
            f"This {work_type} is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {title} as published by the Free Software Foundation",
            f"You should have received a copy of the GNU {title} along with this {work_type}.",
        ),
    )


def _make_creative_commons_family(code: str, title: str) -> LicenseFamily:
    short_name = f"CC {code}"
    long_name = f"Creative Commons {title}"
    full_name = f"{long_name} 4.0 International License"
    return LicenseFamily(
        (short_name, f"{short_name} 4.0", f"{short_name} 3.0", long_name, full_name)
    )


# The public names and standard wording of common licences.
FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
        ),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS',
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "3-clause BSD license",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0", "MPL"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "GPL": _make_gnu_family("General Public License", "GPL", "3.0-or-later", "program"),
    "LGPL": _make_gnu_family("Lesser General Public License", "LGPL", "2.1", "library"),
    "AGPL": _make_gnu_family("Affero General Public License", "AGPL", "3.0", "program"),
    "CC-BY": _make_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _make_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _make_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _make_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _make_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _make_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "all-rights-reserved": LicenseFamily(
        clauses=(
            "All rights reserved.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced",
        ),
    ),
}

NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
    "Published under {} by its authors.",
    "This source code is subject to the terms of the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
MATCH_TEMPLATES = (
    "under {}",
    "under the {}",
    "under a {}",
    "terms of the {}",
    "governed by a {}",
    "License: {}",
    "Identifier: {}",
)

# Synthetic negatives: mentions that do not grant a licence, and notices for fictitious licences.
MENTION_TEMPLATES = (
    "This work is not licensed under the {}.",
    "It was never released under {}.",
    "The article compares the {} with others.",
    "What does {} mean?",
)
OTHER_LICENSE_NAMES = (
    "Example Public License",
    "Sample Software License, Version 2.0",
    "Community Source License, version 3",
    "General Terms and Conditions",
    "state law",
    "new name",
    "same terms as before",
    "supervision of a doctor",
)
HARD_NEGATIVES = (
    "A driving license is required, and all seats are reserved.",
    "They studied at MIT and worked on public software.",
    "The Apache server was restarted with the new version.",
    "The general public has rights under the law.",
    "A copy of the notice was sent free of charge.",
    "Permission to land was granted.",
    "The domain was released after a public hearing.",
    "Creative people met in the commons.",
    "Please cc the author by Friday.",
)
