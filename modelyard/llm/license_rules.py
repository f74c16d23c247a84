"""Signature rules for detecting licences and other rights statements.

A signature is a regular expression over normalized text: lowercased, without ASCII punctuation, and
with single spaces between words. For example, "GPL-2.0+" becomes "gpl 2 0". An @ marks the keyword,
a literal word that every match contains; the signature is evaluated only where that word occurs.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

# MENTION matches a licence family, NAME a specific licence, and VARIANT a narrower form of it.
# WORDING matches a sentence that is unique to one licence's text.
MENTION, NAME, VARIANT, WORDING = PRIORITIES = (1, 2, 3, 4)
CONFIDENCE_BY_PRIORITY = {MENTION: 0.5, NAME: 0.85, VARIANT: 0.95, WORDING: 0.99}

# Maximum number of words a match can span on either side of its keyword.
CONTEXT_WORDS = 24


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. ``binding`` rules are reported even inside a higher-priority match."""

    label: str
    signature: str
    priority: int
    binding: bool = False

    def __post_init__(self) -> None:
        if (
            self.signature.count("@") != 1
            or not self.keyword
            or self.priority not in PRIORITIES
        ):
            raise ValueError(
                f"A rule needs one @keyword and a priority in {PRIORITIES}: {self}"
            )

    @property
    def keyword(self) -> str:
        return re.search(r"@(\w*)", self.signature)[1]


BINDING_RULES = (
    LicenseRule("mit", "under the @mit license", VARIANT, binding=True),
    LicenseRule("apache-2", "@apache license version 2", VARIANT, binding=True),
    LicenseRule("cc-by-nc", "@cc by nc", NAME, binding=True),
)

LICENSE_PATTERN = "licen[cs]e"

LICENSE_TEXT_PATTERNS = {
    "mit": [
        "permission is @hereby granted free of charge to any person obtaining a copy",
        "shall be included in all copies or @substantial portions of the software",
    ],
    "isc": [
        "permission to use copy modify and(?: or)? distribute this software for any purpose "
        "with or without fee is @hereby granted",
    ],
    "bsd": [
        "@redistribution and use in source and binary forms with or without modification"
    ],
    "bsd-3-clause": [
        r"may be used to @endorse or promote products derived from this software"
    ],
    "bsd-4-clause": [
        "all @advertising materials mentioning features or use of this software must"
    ],
    "apache-2": [
        "@apache org licenses license 2 0",
        r"licensed to the @apache software foundation(?: asf)? under one or more contributor",
    ],
    "apache-1.1": [
        "this product includes software developed by the @apache software foundation"
    ],
    "zlib": ["the origin of this software must not be @misrepresented"],
    "bsl-1.0": [
        "machine @executable object code generated by a source language processor"
    ],
    "unlicense": ["free and @unencumbered software released into the public domain"],
    "wtfpl": [r"do what the \w+ you want to public @license"],
    "beerware": ["you can buy me a @beer in return"],
    "json": ["the software shall be used for good not @evil"],
    "mpl-2": [
        "this source code form is subject to the terms of the @mozilla public license v 2 0",
        "@mozilla org mpl 2 0",
    ],
    "epl": ["made available under the terms of the @eclipse public license"],
    "cddl": [
        "subject to the terms of the common development and distribution @license"
    ],
    "postgresql": ["without fee and without a written agreement is @hereby granted"],
    "openssl": [
        "software developed by the @openssl project for use in the openssl toolkit"
    ],
    "perl": ["under the same terms as @perl(?: 5)? itself"],
    "ruby": ["under the same terms as @ruby itself"],
    "ofl": ["this font software is licensed under the @sil open font license"],
    "cc0": [
        "has @waived all copyright and related or neighbou?ring rights",
        "@creativecommons org publicdomain zero",
    ],
    "commons-clause": ["does not grant to you the right to @sell the software"],
    "us-government": ["work of the (?:united states|u s) (?:federal )?@government"],
    "no-ai-training": [
        r"may not be used (?:to train|for training(?: of)?) (?:ai|artificial intelligence) @models",
        "text and data @mining (?:is prohibited|rights are reserved)",
    ],
}

NAME_PATTERNS = {
    "mit": [
        f"@mit {LICENSE_PATTERN}d?",
        f"@expat {LICENSE_PATTERN}",
        "identifier @mit",
        f"{LICENSE_PATTERN}s? @mit",
    ],
    "apache-2": [
        f"@apache(?: software)?(?: {LICENSE_PATTERN})?(?: version| v)? 2(?: 0)?",
        "@apache2",
    ],
    "apache-1.1": [f"@apache(?: software)?(?: {LICENSE_PATTERN})?(?: version| v)? 1 1"],
    "bsd-2-clause": [
        "@bsd 2 clause",
        "(?:2|two) clause @bsd",
        "simplified @bsd",
        f"@freebsd {LICENSE_PATTERN}",
    ],
    "bsd-3-clause": [
        "@bsd 3 clause",
        "(?:3|three) clause @bsd",
        "(?:new|revised|modified) @bsd",
    ],
    "bsd-4-clause": ["@bsd 4 clause", "(?:4|four) clause @bsd", "original @bsd"],
    "0bsd": ["@0bsd", "(?:0|zero) clause @bsd", "@bsd zero clause"],
    "isc": [f"@isc {LICENSE_PATTERN}", "identifier @isc"],
    "zlib": [f"@zlib(?: libpng)? {LICENSE_PATTERN}", "identifier @zlib"],
    "bsl-1.0": [f"@boost software {LICENSE_PATTERN}", "@bsl 1 0"],
    "busl-1.1": ["business source @license", "@busl 1 1"],
    "unlicense": ["the @unlicense", "@unlicense org", "identifier @unlicense"],
    "wtfpl": ["@wtfpl"],
    "beerware": ["@beerware", f"@beer ware {LICENSE_PATTERN}"],
    "x11": [f"@x11 {LICENSE_PATTERN}"],
    "ncsa": [f"@ncsa(?: open source)? {LICENSE_PATTERN}"],
    "postgresql": [f"@postgresql {LICENSE_PATTERN}"],
    "openssl": [f"@openssl {LICENSE_PATTERN}"],
    "python": [
        f"python software @foundation {LICENSE_PATTERN}",
        f"@psf {LICENSE_PATTERN}",
    ],
    "php": [f"@php {LICENSE_PATTERN}"],
    "ruby": [f"@ruby {LICENSE_PATTERN}"],
    "vim": [f"@vim {LICENSE_PATTERN}"],
    "curl": [f"@curl {LICENSE_PATTERN}"],
    "unicode": [f"@unicode(?: inc)? {LICENSE_PATTERN}"],
    "w3c": [
        f"@w3c (?:software|document)(?: and document| notice and)? {LICENSE_PATTERN}"
    ],
    "upl-1.0": [f"universal @permissive {LICENSE_PATTERN}", "@upl 1 0"],
    "ms-pl": [f"@microsoft public {LICENSE_PATTERN}"],
    "ms-rl": [f"microsoft @reciprocal {LICENSE_PATTERN}"],
    "mulan": [f"@mulan (?:psl|permissive software {LICENSE_PATTERN})"],
    "blueoak": [f"blue @oak model {LICENSE_PATTERN}"],
    "sspl": ["server side public @license", "@sspl"],
    "elastic": [f"@elastic {LICENSE_PATTERN}"],
    "polyform": [f"@polyform \\w+(?: \\w+)? {LICENSE_PATTERN}"],
    "commons-clause": ["@commons clause"],
    "hippocratic": [f"@hippocratic {LICENSE_PATTERN}"],
    "openrail": ["@openrail(?: m)?", "responsible ai @license"],
    "odbl": ["@odbl", f"open @database {LICENSE_PATTERN}"],
    "odc-by": ["@odc by", f"open data @commons attribution {LICENSE_PATTERN}"],
    "pddl": ["open data @commons public domain dedication", "@odc pddl"],
    "cdla": ["@cdla (?:permissive|sharing)", "community data @license agreement"],
    "ogl": [f"open @government {LICENSE_PATTERN}"],
    "etalab": ["@licence ouverte"],
    "dl-de": ["@datenlizenz deutschland"],
    "art-libre": ["@licence art libre", "free art @license"],
    "cc0": ["@cc0", "@cc zero", "creative @commons (?:zero|0)"],
    "public-domain": [
        "(?:released|placed|dedicated) (?:in|into|to) the public @domain",
        "public @domain (?:mark|dedication)",
        "@creativecommons org publicdomain mark",
    ],
    "all-rights-reserved": [
        "all rights @reserved",
        "alle rechte @vorbehalten",
        "tous @droits r[ée]serv[ée]s",
        "todos los derechos @reservados",
        "todos os direitos @reservados",
        "tutti i diritti @riservati",
        "alle rechten @voorbehouden",
    ],
    "proprietary": [
        "@proprietary and confidential",
        "confidential and @proprietary",
        "@unauthorized (?:copying|reproduction|distribution)(?: \\w+){0,8} prohibited",
        "may not be @reproduced(?: \\w+){0,12} without(?: \\w+){0,4} permission",
    ],
}

MENTION_PATTERNS = {
    "apache": [f"@apache(?: software)? {LICENSE_PATTERN}"],
    "bsd": [f"@bsd(?: style| like)? {LICENSE_PATTERN}d?"],
    "creative-commons": ["creative @commons", "@creativecommons org"],
    "copyright": [
        "@copyright(?: c| ©)? (?:19|20)[0-9][0-9]",
        "protected by @copyright",
    ],
    "public-domain": [
        "in the public @domain",
        "@gemeinfrei",
        "@domaine public",
        "@dominio p[úu]blico",
    ],
    "non-commercial": [
        "for non @commercial (?:use|purposes) only",
        "not for @commercial use",
    ],
    "end-user-agreement": ["end user @license agreement", "@eula"],
}

# Maps each versioned licence family to its full-name pattern and the versions in use.
VERSIONED_LICENSES = {
    "gpl": (f"@gnu(?: general)? public {LICENSE_PATTERN}", ("1", "2", "3")),
    "lgpl": (
        f"@gnu (?:lesser|library)(?: general)? public {LICENSE_PATTERN}",
        ("2", "2.1", "3"),
    ),
    "agpl": (f"@affero(?: general)? public {LICENSE_PATTERN}", ("1", "3")),
    "gfdl": (f"@gnu free documentation {LICENSE_PATTERN}", ("1.1", "1.2", "1.3")),
    "mpl": (f"@mozilla public {LICENSE_PATTERN}", ("1.1", "2")),
    "epl": (f"@eclipse public {LICENSE_PATTERN}", ("1", "2")),
    "eupl": (f"@european union public {LICENSE_PATTERN}", ("1.1", "1.2")),
    "cddl": ("common development and distribution @license", ("1", "1.1")),
    "osl": ("open software @license", ("2.1", "3")),
    "afl": (f"@academic free {LICENSE_PATTERN}", ("2.1", "3")),
    "lppl": (f"@latex project public {LICENSE_PATTERN}", ("1.2", "1.3")),
    "ofl": (f"@sil open font {LICENSE_PATTERN}", ("1", "1.1")),
    "artistic": (f"@artistic {LICENSE_PATTERN}", ("1", "2")),
    "cecill": (f"@cecill(?: free software)? {LICENSE_PATTERN}", ("2", "2.1")),
}
OR_LATER_FAMILIES = ("gpl", "lgpl", "agpl", "gfdl")
OR_LATER_PATTERN = (
    "(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?"
)

# Creative Commons full-name patterns for each term, licence codes, and versions.
CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:ative)?s(?: works)?",
}
CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("2", "2.5", "3", "4")


def _version_pattern(version: str) -> str:
    """Return the regex for a version number. '2' matches 2 and 2.0, but not 2.1."""
    return (
        version.replace(".", " ") if "." in version else f"{version}(?: 0|(?! [1-9] ))"
    )


def _build_versioned_rules() -> Iterator[LicenseRule]:
    published_by = "(?: as published by the free software foundation)?(?: either)?"
    for family, (full_name, versions) in VERSIONED_LICENSES.items():
        yield LicenseRule(family, full_name, MENTION)
        yield LicenseRule(family, f"@{family} {LICENSE_PATTERN}d?", MENTION)
        for version in versions:
            version_regex = _version_pattern(version)
            major = version.partition(".")[0]
            signatures = [
                f"{full_name}(?: {family})?{published_by} (?:version |v ?)?{version_regex}",
                f"@{family} (?:version |v ?)?{version_regex}",
            ]
            if family in OR_LATER_FAMILIES:
                signatures.append(
                    f"@{family}v{major}{version_regex.removeprefix(major)}"
                )
            for signature in signatures:
                yield LicenseRule(f"{family}-{version}", signature, NAME)
                if family in OR_LATER_FAMILIES:
                    yield LicenseRule(
                        f"{family}-{version}-or-later",
                        signature + OR_LATER_PATTERN,
                        VARIANT,
                    )


def _build_cc_rules() -> Iterator[LicenseRule]:
    for code in CC_LICENSES:
        terms = code.split("-")
        signatures = [
            f"@cc {' '.join(terms)}",
            f"creative @commons {' '.join(CC_TERMS[term] for term in terms)}",
            f"@creativecommons org licenses {' '.join(terms)}",
        ]
        yield from (
            LicenseRule(f"cc-{code}", signature, NAME) for signature in signatures
        )
        for signature, version in product(signatures, CC_VERSIONS):
            yield LicenseRule(
                f"cc-{code}-{version}",
                f"{signature} {_version_pattern(version)}",
                VARIANT,
            )


def _build_rules_from_patterns(
    patterns_by_label: dict[str, list[str]], priority: int
) -> Iterator[LicenseRule]:
    return (
        LicenseRule(label, pattern, priority)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    )


# Order matters: when detections have the same span and priority, the earlier rule wins.
RULES = (
    *BINDING_RULES,
    *_build_rules_from_patterns(LICENSE_TEXT_PATTERNS, WORDING),
    *_build_versioned_rules(),
    *_build_cc_rules(),
    *_build_rules_from_patterns(NAME_PATTERNS, NAME),
    *_build_rules_from_patterns(MENTION_PATTERNS, MENTION),
)
