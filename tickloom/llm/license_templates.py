"""Text templates used for licence scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template for licence `label`. A match must contain all `key_phrases`, or the full text if there are none."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licences.
COMMON_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Other names and short identifiers that require an exact phrase match.
OTHER_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("proprietary", "All rights reserved"),
)

# Opening sentences of standard licence notices. These use fuzzy matching to tolerate edits.
NOTICES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache", "except in compliance"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsl",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
        ("free of charge", "person or organization"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("can redistribute", "GNU General Public"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("is granted to anyone", "including commercial applications"),
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
