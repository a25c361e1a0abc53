"""Templates for common license texts and notices, in SPDX template markup."""

from dataclasses import dataclass

MENTION, NOTICE, FULL_TEXT = 0.5, 0.9, 1.0


@dataclass(frozen=True)
class Template:
    """A text pattern that indicates a license.

    Attributes:
        markup: mandatory words, ``<<beginOptional>>`` ... ``<<endOptional>>`` around optional text,
            and ``<<var;name="..."; ...>>`` for a replaceable region. If the region's ``match`` is
            literal text or ``|``-separated alternatives, one of them must match. Otherwise the
            region is a wildcard for up to ``words`` words (default 30).
        confidence: the confidence assigned to a match, from 0 to 1.
    """

    label: str
    markup: str
    confidence: float = NOTICE


def optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def replaceable(name: str, max_words: int) -> str:
    return f'<<var;name="{name}";words="{max_words}">>'


def one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


# A name alone identifies the license family but does not imply that it applies to the text.
NAME_MENTIONS = (
    Template("gpl", "GNU General Public License", MENTION),
    Template("apache", "Apache License", MENTION),
    Template("cc-by", "CC BY", MENTION),
    Template("mit", "MIT License", MENTION),
)

_LICENSE = one_of("license", "licence")
_LICENSED_UNDER = (
    f"{one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under "
    f"{optional('the terms of')} {optional(one_of('the', 'a', 'an'))}"
)
_BULLET = replaceable("bullet", 1)

# The GNU licenses and their versions.
_GNU_LICENSES = (
    ("gpl", "General", ("2", "3")),
    ("lgpl", "Lesser General", ("2.1", "3")),
    ("agpl", "Affero General", ("3",)),
)
# The Creative Commons licenses, the full names of their conditions, and their versions.
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_CONDITIONS = {
    "by": "Attribution",
    "sa": one_of("ShareAlike", "Share Alike"),
    "nd": one_of("NoDerivatives", "NoDerivs", "No Derivative Works"),
    "nc": one_of("NonCommercial", "Non Commercial"),
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_version_markup(version: str) -> str:
    return one_of(f"version {version}", f"v {version}", f"v{version}", version).replace(
        ".", " "
    )


def _build_gnu_notices(
    family: str, name: str, version: str
) -> tuple[Template, Template]:
    label = f"{family}-{float(version)}"
    title = f"GNU {name} Public {_LICENSE}"
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation, {optional('either')} "
        f"version {version} {optional('of the License')} "
        f"{optional('or (at your option) any later version')}"
    )
    return Template(
        label, f"{_LICENSED_UNDER} {title} {_build_version_markup(version)}"
    ), Template(label, header)


def _build_cc_notices(code: str, version: str) -> tuple[Template, Template]:
    label = f"cc-{code}-{version}"
    name = " ".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
    return (
        Template(label, f"{_LICENSED_UNDER} CC {code} {version}"),
        Template(
            label,
            f"{_LICENSED_UNDER} Creative Commons {name} {optional(_LICENSE)} {version}",
        ),
    )


NOTICES = (
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {optional(_LICENSE)} {_build_version_markup('2.0')}",
    ),
    Template(
        "mpl-2.0",
        f"{_LICENSED_UNDER} Mozilla Public {_LICENSE} {_build_version_markup('2.0')}",
    ),
    Template(
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public {_LICENSE} {_build_version_markup('2.0')}",
    ),
    Template(
        "cc0-1.0",
        f"{_LICENSED_UNDER} {optional('Creative Commons')} CC0 {optional('1.0')}",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        notice
        for family, name, versions in _GNU_LICENSES
        for version in versions
        for notice in _build_gnu_notices(family, name, version)
    ),
    *(
        notice
        for code in _CC_LICENSES
        for version in _CC_VERSIONS
        for notice in _build_cc_notices(code, version)
    ),
)

# The grants and conditions of the short permissive licenses, up to their disclaimers.
_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice {optional("(including the next paragraph)")} shall be included in
    all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS"
"""
_ISC = f"""
    Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
"""
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {replaceable("holder", 12)} nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior
    written permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {replaceable("holder", 12)} "AS IS"'

FULL_TEXTS = (
    Template("mit", _MIT, FULL_TEXT),
    Template("isc", _ISC, FULL_TEXT),
    Template("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER, FULL_TEXT),
    Template(
        "bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER, FULL_TEXT
    ),
)

TEMPLATES = NAME_MENTIONS + NOTICES + FULL_TEXTS
