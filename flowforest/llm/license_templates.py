"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice or excerpt that identifies a document as licensed under ``license``."""

    license: str
    text: str


# SPDX identifiers paired with common one-line notices, followed by distinctive excerpts from the official notices.
STANDARD_TEMPLATES = (
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate("MIT", "Licensed under the MIT License."),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate(
        "GPL-2.0", "Licensed under the GNU General Public License, version 2."
    ),
    LicenseTemplate(
        "GPL-3.0", "Licensed under the GNU General Public License, version 3."
    ),
    LicenseTemplate("CC-BY-4.0", "Licensed under CC BY 4.0."),
    LicenseTemplate("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    LicenseTemplate("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    LicenseTemplate("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    LicenseTemplate("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    LicenseTemplate("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    LicenseTemplate(
        "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"
    ),
    LicenseTemplate(
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    LicenseTemplate(
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    LicenseTemplate(
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate(
        "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    LicenseTemplate(
        "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "LicenseRef-BSD-Family",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(
            spdx_id,
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version} "
            "of the License",
        )
        for spdx_id, name, version in (
            ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        )
    ),
)
