"""Templates for common license notices, written in SPDX license template markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice pattern and the ``label`` assigned to texts that match it.

    In ``markup``, text between ``<<beginOptional>>`` and ``<<endOptional>>`` is optional, and ``<<var;name=holder>>``
    matches any sequence of words. All other words are mandatory. Matching ignores case and punctuation.

    A variable region is unbounded unless a field such as ``;words=3`` limits its length. A region that is not enclosed
    by literal text, such as the holder in an optional copyright line, stops at the end of the line and never affects
    whether the template matches.
    """

    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _build_gnu_templates(label: str, variant: str, version: str) -> list[Template]:
    name = f"GNU {variant} General Public License"
    publisher = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    return [
        Template(label, f"{name} {publisher} version {version}"),
        Template(label, f"{name} v{version}"),
        Template(label, f"SPDX-License-Identifier: {label}"),
    ]


def _build_creative_commons_templates(label: str, terms: str) -> list[Template]:
    """Build a template per name and version. The version stops a name from matching as a prefix of a longer one."""
    names = (
        label,
        f"Creative Commons {terms}",
        f"creativecommons.org/licenses/{label.removeprefix('cc-')}",
    )
    return [
        Template(label, f"{name} {version}")
        for name in names
        for version in ("2.0", "2.5", "3.0", "4.0")
    ]


# Short license mentions, any one of which is enough to flag a text for review.
KEY_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: <<var;name=bullet>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<var;name=bullet>> Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_VERSION_WORDS = ("", "v.", "ver.", "version")

NOTICES = (
    Template(
        "mit",
        """<<beginOptional>>MIT License<<endOptional>> <<beginOptional>>Copyright <<var;name=holder>><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=work>>
        to deal in the <<var;name=work>> without restriction""",
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "apache-2",
        """Licensed <<beginOptional>>to you<<endOptional>> under the Apache <<beginOptional>>Software<<endOptional>>
        License, <<beginOptional>>Version<<endOptional>> 2.0 <<beginOptional>>(the "License"); you may not use
        <<var;name=work>> except in compliance with the License.<<endOptional>>""",
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd-2-clause",
        f'{_BSD_TERMS} This software is provided <<var;name=holder>> "as is"',
    ),
    Template(
        "bsd-3-clause",
        f"""{_BSD_TERMS} <<var;name=bullet>> Neither the name of <<var;name=holder>> nor the names of its
        contributors may be used to endorse or promote products derived from this software""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice""",
    ),
    *(
        Template(
            "mpl-2", f"subject to the terms of the Mozilla Public License, {word} 2.0"
        )
        for word in _VERSION_WORDS
    ),
    Template(
        "unlicense",
        "This is free and unencumbered <<var;name=work>> released into the public domain",
    ),
    *_build_gnu_templates("gpl-2", "", "2"),
    *_build_gnu_templates("gpl-3", "", "3"),
    *_build_gnu_templates("lgpl-2.1", "Lesser", "2.1"),
    *_build_gnu_templates("lgpl-3", "Lesser", "3"),
    *_build_gnu_templates("agpl-3", "Affero", "3"),
    *_build_creative_commons_templates("cc-by", "Attribution"),
    *_build_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("cc-by-nd", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    Template(
        "all-rights-reserved",
        "<<beginOptional>>Copyright <<var;name=holder>><<endOptional>> All rights reserved",
    ),
)
