"""Text templates for license detection, labeled with SPDX identifiers where available."""

from collections.abc import Iterator
from typing import NamedTuple

from rentroll.llm import license_texts as texts


class LicenseTemplate(NamedTuple):
    """One text variant of a license. For each keyword in `names`, a match must share a bigram containing it."""

    license_id: str
    category: str
    text: str
    names: str = ""


class LicenseFamily(NamedTuple):
    """License versions that share a title. `names` holds the keywords that distinguish it from other titles."""

    code: str
    category: str
    title: str
    names: str
    versions: tuple[str, ...] = ()
    headers: tuple[str, ...] = ()


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "limited_use",
    "no_derivatives",
    "noncommercial",
    "reserved",
)
(
    PUBLIC_DOMAIN,
    PERMISSIVE,
    COPYLEFT,
    LIMITED_USE,
    NO_DERIVATIVES,
    NONCOMMERCIAL,
    RESERVED,
) = CATEGORIES

_GNU_HEADERS = (
    texts.GNU_HEADER,
    texts.GNU_SINGLE_VERSION,
    "version {version} of the {name}",
)
_APACHE_HEADERS = (
    texts.APACHE_HEADER,
    f"{texts.APACHE_HEADER} {texts.APACHE_DISCLAIMER}",
)
_FAMILIES = (
    LicenseFamily("MIT", PERMISSIVE, "MIT License", "MIT"),
    LicenseFamily("ISC", PERMISSIVE, "ISC License", "ISC"),
    LicenseFamily("BSD", PERMISSIVE, "BSD License", "BSD"),
    LicenseFamily("Zlib", PERMISSIVE, "zlib License", "zlib"),
    LicenseFamily(
        "Apache", PERMISSIVE, "Apache License", "Apache", ("2.0",), _APACHE_HEADERS
    ),
    LicenseFamily(
        "Apache",
        PERMISSIVE,
        "Apache Software License",
        "Apache License",
        ("1.0", "1.1", "2.0"),
    ),
    LicenseFamily(
        "Artistic",
        PERMISSIVE,
        "under the Artistic License",
        "Artistic License",
        ("1.0", "2.0"),
    ),
    LicenseFamily("BSL", PERMISSIVE, "Boost Software License", "Boost", ("1.0",)),
    LicenseFamily(
        "PSF",
        PERMISSIVE,
        "Python Software Foundation License",
        "Python License",
        ("2.0",),
    ),
    LicenseFamily("MS-PL", PERMISSIVE, "Microsoft Public License", "Microsoft"),
    LicenseFamily(
        "OGL-UK",
        PERMISSIVE,
        "Open Government Licence",
        "Government",
        ("1.0", "2.0", "3.0"),
    ),
    LicenseFamily("OFL", COPYLEFT, "SIL Open Font License", "Font", ("1.0", "1.1")),
    LicenseFamily(
        "MPL",
        COPYLEFT,
        "Mozilla Public License",
        "Mozilla",
        ("1.0", "1.1"),
        (texts.MOZILLA_1_HEADER,),
    ),
    LicenseFamily(
        "MPL",
        COPYLEFT,
        "Mozilla Public License",
        "Mozilla",
        ("2.0",),
        (texts.MOZILLA_2_HEADER,),
    ),
    LicenseFamily(
        "EPL",
        COPYLEFT,
        "Eclipse Public License",
        "Eclipse",
        ("1.0", "2.0"),
        (texts.ECLIPSE_HEADER,),
    ),
    LicenseFamily(
        "EUPL",
        COPYLEFT,
        "European Union Public License",
        "Union License",
        ("1.1", "1.2"),
    ),
    LicenseFamily(
        "CDDL",
        COPYLEFT,
        "Common Development and Distribution License",
        "Development License",
        ("1.0", "1.1"),
    ),
    LicenseFamily("ODbL", COPYLEFT, "Open Database License", "Open", ("1.0",)),
    LicenseFamily(
        "GPL",
        COPYLEFT,
        "GNU General Public License",
        "GNU License",
        ("1.0", "2.0", "3.0"),
        _GNU_HEADERS,
    ),
    LicenseFamily(
        "LGPL",
        COPYLEFT,
        "GNU Library General Public License",
        "Library",
        ("2.0",),
        _GNU_HEADERS,
    ),
    LicenseFamily(
        "LGPL",
        COPYLEFT,
        "GNU Lesser General Public License",
        "Lesser",
        ("2.0", "2.1", "3.0"),
        _GNU_HEADERS,
    ),
    LicenseFamily(
        "AGPL",
        COPYLEFT,
        "GNU Affero General Public License",
        "Affero",
        ("1.0", "3.0"),
        _GNU_HEADERS,
    ),
    LicenseFamily(
        "GFDL",
        COPYLEFT,
        "GNU Free Documentation License",
        "",
        ("1.1", "1.2", "1.3"),
        (texts.GNU_DOCUMENT_HEADER,),
    ),
    LicenseFamily("BUSL", LIMITED_USE, "Business Source License", "Business", ("1.1",)),
    LicenseFamily(
        "SSPL", LIMITED_USE, "Server Side Public License", "Server License", ("1.0",)
    ),
    LicenseFamily("Elastic", LIMITED_USE, "Elastic License", "Elastic", ("2.0",)),
)

# Short license grants and references to license texts. A match must include both the first and the last word.
_MENTIONS = {
    ("Public-Domain", PUBLIC_DOMAIN): (
        "released into the public domain",
        "dedicated to the public domain",
    ),
    ("CC0-1.0", PUBLIC_DOMAIN): (
        "CC0 1.0",
        "Creative Commons Zero",
        "creativecommons.org/publicdomain/zero",
    ),
    ("WTFPL", PUBLIC_DOMAIN): (
        "under the WTFPL",
        "License: WTFPL",
        "Identifier: WTFPL",
    ),
    ("MIT", PERMISSIVE): ("MIT-style license", "licensed under MIT"),
    ("BSD", PERMISSIVE): ("BSD-style license",),
    ("BSD-2-Clause", PERMISSIVE): ("Simplified BSD",),
    ("BSD-3-Clause", PERMISSIVE): (
        "New BSD License",
        "Modified BSD License",
        "Revised BSD License",
    ),
    ("Apache-2.0", PERMISSIVE): (
        "Apache-2.0",
        "licensed under Apache 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    **{
        (code, COPYLEFT): (f"GNU {code}", f"under the {code}")
        for code in ("GPL", "LGPL", "AGPL", "GFDL")
    },
    ("Proprietary", RESERVED): (
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# "All rights reserved" in English, German, French, Spanish, Portuguese, Italian, Dutch and Russian.
_RIGHTS_RESERVED_NOTICES = (
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Tous droits réservés",
    "Todos los derechos reservados",
    "Todos os direitos reservados",
    "Tutti i diritti riservati",
    "Alle rechten voorbehouden",
    "Все права защищены",
)

# Licenses short enough to be quoted in full, as (id, category, terms, suffix). The suffix is often omitted.
_LICENSE_EXCERPTS = (
    ("Unlicense", PUBLIC_DOMAIN, texts.UNLICENSE_OPENING, texts.UNLICENSE_GRANT),
    ("CC0-1.0", PUBLIC_DOMAIN, texts.CC0_HEADER, ""),
    (
        "MIT",
        PERMISSIVE,
        f"{texts.MIT_GRANT}, {texts.MIT_CONDITION}",
        texts.MIT_DISCLAIMER,
    ),
    ("MIT-0", PERMISSIVE, f"{texts.MIT_GRANT}. {texts.MIT_DISCLAIMER}", ""),
    (
        "ISC",
        PERMISSIVE,
        f"{texts.ISC_GRANT}, {texts.ISC_CONDITION}",
        texts.ISC_DISCLAIMER,
    ),
    ("0BSD", PERMISSIVE, f"{texts.ISC_GRANT}. {texts.ISC_DISCLAIMER}", ""),
    ("BSD-2-Clause", PERMISSIVE, texts.BSD_GRANT, texts.BSD_DISCLAIMER),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        f"{texts.BSD_GRANT} 3. {texts.BSD_ENDORSEMENT}",
        texts.BSD_DISCLAIMER,
    ),
    (
        "BSD-4-Clause",
        PERMISSIVE,
        f"{texts.BSD_GRANT} 3. {texts.BSD_ADVERTISING} 4. {texts.BSD_ENDORSEMENT}",
        texts.BSD_DISCLAIMER,
    ),
    ("Zlib", PERMISSIVE, texts.ZLIB, ""),
    ("BSL-1.0", PERMISSIVE, texts.BOOST, ""),
    ("PSF-2.0", PERMISSIVE, texts.PYTHON_GRANT, ""),
)

# Creative Commons licenses, as (code, name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", NO_DERIVATIVES),
    ("BY-NC", "Attribution-NonCommercial", NONCOMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NONCOMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NONCOMMERCIAL),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_spdx_template(license_id: str, category: str) -> LicenseTemplate:
    return LicenseTemplate(
        license_id, category, f"SPDX-License-Identifier: {license_id}", license_id
    )


def _generate_family_templates(family: LicenseFamily) -> Iterator[LicenseTemplate]:
    """Yield templates for the unversioned license and for each version's SPDX tag, short name, title and headers."""
    yield LicenseTemplate(family.code, family.category, family.title, family.names)
    if family.code.isupper() and family.code.isalpha():
        yield LicenseTemplate(family.code, family.category, f"License: {family.code}")
    for version in family.versions:
        license_id = f"{family.code}-{version}"
        short_name = f"{family.code} {version}"
        yield _build_spdx_template(license_id, family.category)
        # Acronyms are unambiguous, but names need the word "license": "Apache 2.0" is also a web server.
        for text in (
            (f"{short_name} license", f"License: {short_name}")
            if family.code.istitle()
            else (short_name,)
        ):
            yield LicenseTemplate(license_id, family.category, text, short_name)
        for text_format in ("{name}, version {version}", *family.headers):
            text = text_format.format(name=family.title, version=version)
            yield LicenseTemplate(
                license_id, family.category, text, f"{family.names} {version}"
            )


def _generate_all_templates() -> Iterator[LicenseTemplate]:
    yield from (
        LicenseTemplate("All-Rights-Reserved", RESERVED, text)
        for text in _RIGHTS_RESERVED_NOTICES
    )
    for (license_id, category), mentions in _MENTIONS.items():
        for text in mentions:
            yield LicenseTemplate(
                license_id, category, text, f"{text.split()[0]} {text.split()[-1]}"
            )
    for license_id, category, terms, suffix in _LICENSE_EXCERPTS:
        yield _build_spdx_template(license_id, category)
        yield from (
            LicenseTemplate(license_id, category, text)
            for text in (terms, f"{terms} {suffix}".strip())
        )
    for clause_count in "234":
        for text in (f"BSD {clause_count}-Clause", f"{clause_count}-clause BSD"):
            yield LicenseTemplate(
                f"BSD-{clause_count}-Clause", PERMISSIVE, text, f"BSD {clause_count}"
            )
    for family in _FAMILIES:
        yield from _generate_family_templates(family)
    for code, name, category in _CREATIVE_COMMONS:
        title = f"Creative Commons {name}"
        yield from _generate_family_templates(
            LicenseFamily(
                f"CC-{code}", category, title, name, _CREATIVE_COMMONS_VERSIONS
            )
        )
        if category != PERMISSIVE:
            yield LicenseTemplate(f"CC-{code}", category, f"CC {code}", code)


TEMPLATES = tuple(dict.fromkeys(_generate_all_templates()))
