"""The names and standard notices of common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. ``agreement`` is the minimum fraction of matching words; 1 means verbatim."""

    label: str
    text: str
    agreement: float = 1.0


# The names of the three best-known license families.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# The names of specific licenses and versions, with labels based on their SPDX identifiers.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("bsd-2-clause", "BSD 2-Clause License"),
    Template("bsd-3-clause", "BSD 3-Clause License"),
    Template("cc-by-4.0", "CC BY 4.0"),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc-4.0", "CC BY-NC 4.0"),
    Template("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    Template("cc-by-nd-4.0", "CC BY-ND 4.0"),
    Template("cc-by-sa-4.0", "CC BY-SA 4.0"),
    Template("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("cc0-1.0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl-2.0", "Mozilla Public License, version 2.0"),
)

# The opening words of the notices that licenses require. Fuzzy matching also finds lightly edited copies.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
        0.8,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.8,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
        0.8,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        0.8,
    ),
)

STANDARD_TEMPLATES = FAMILY_NAMES + LICENSE_NAMES + NOTICES
