"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """Reference text for a licence. Matching ignores case and punctuation.

    Every key phrase must appear verbatim in a document, while the rest of the text may match
    approximately. If no key phrases are given, the whole text is treated as one.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the main licence families.
FAMILY_TEMPLATES = (
    LicenceTemplate("gpl", "GNU General Public License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("mit", "MIT License"),
)

# Names of specific versions, variants and other licences.
NAME_TEMPLATES = (
    LicenceTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenceTemplate("lgpl", "GNU Lesser General Public License"),
    LicenceTemplate("agpl", "GNU Affero General Public License"),
    LicenceTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenceTemplate("mpl", "Mozilla Public License"),
    LicenceTemplate("epl", "Eclipse Public License"),
    LicenceTemplate("cc-by", "Creative Commons Attribution"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of licences that are usually quoted without being named.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("redistribution and use", "are permitted provided that"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("permission to use", "with or without fee is hereby granted"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose",
        ("free and unencumbered software", "public domain"),
    ),
)

ALL_TEMPLATES = FAMILY_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
