"""Test license detection against a brute-force sliding-window search."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from rentroll.llm.license_templates import TEMPLATES, LicenseTemplate
from rentroll.llm.licenses import scan_licenses
from tests.llm.corpus import documents, replace_words, generate_text


def scan_texts(spark, texts, **options):
    return sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    )


def best_dice_score(text: str, template: str) -> float:
    def bigrams(words):
        return list(zip(words, words[1:]))

    text_bigrams = bigrams(text.split())
    template_bag = Counter(bigrams(template.split()))
    windows = (
        text_bigrams[start:stop]
        for stop in range(len(text_bigrams) + 1)
        for start in range(stop)
    )
    scores = (
        2
        * (Counter(window) & template_bag).total()
        / (len(window) + template_bag.total())
        for window in windows
    )
    return max(scores, default=0)


def test_size_bounds_cause_no_false_negatives(spark):
    rng = random.Random(0)
    template = "a b a b c d a c c"
    texts = [" ".join(rng.choices("abcd", k=rng.randint(1, 40))) for _ in range(400)]
    expected = [
        dice if (dice := best_dice_score(text, template)) >= 0.7 else None
        for text in texts
    ]
    assert 40 < expected.count(None) < 360
    rows = scan_texts(
        spark,
        texts,
        templates=[LicenseTemplate("ours", "custom", template)],
        threshold=0.7,
    )
    assert [row.dice is None for row in rows] == [dice is None for dice in expected]
    for row, text in zip(rows, texts):
        for match in row.matches:
            assert match.dice == pytest.approx(
                best_dice_score(
                    " ".join(text.split()[match.word :][: match.words]), template
                )
            )


def test_each_template_embedded_in_text_matches_only_its_own_license(spark):
    commented_notices = (
        "\n# ".join(template.text.upper().split()) for template in TEMPLATES
    )
    texts = [
        f"{generate_text(1)} of the\n# {notice}\nin the {generate_text(2)}"
        for notice in commented_notices
    ]
    actual = [
        [(match.license_id, match.dice) for match in row.matches]
        for row in scan_texts(spark, texts)
    ]
    assert actual == [[(template.license_id, 1.0)] for template in TEMPLATES]


def test_edits_lower_dice_score_and_most_restrictive_license_takes_precedence(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.license_id == "MIT"),
        key=len,
    )
    mixed_text = (
        "Released under the MIT Licence. Pictures: CC BY-NC 4.0 and CC BY-NC-SA 3.0."
    )
    edited, mixed, unmatched = scan_texts(
        spark,
        [
            replace_words(mit_text, 10, 40),
            mixed_text,
            "Released under the usual license, 4.0",
        ],
    )
    assert edited.license_id == "MIT" and 0.9 < edited.dice < 1
    assert [match.license_id for match in mixed.matches] == [
        "MIT",
        "CC-BY-NC-4.0",
        "CC-BY-NC-SA-3.0",
    ]
    assert (mixed.license_id, mixed.category, unmatched.license_id) == (
        "CC-BY-NC-4.0",
        "noncommercial",
        None,
    )


def test_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 300_000)} {notice}"),
        (4, notice),
        (4, notice),
    ]
    rows += [(None, notice, None, None), (5, "All rights"), (6, "rights reserved")]
    single_batch_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    result_df = scan_licenses(single_batch_df).selectExpr(
        "doc_id", "get(matches, 0).word"
    )
    expected = [
        (1, None),
        (2, None),
        (3, 300_000),
        (4, 0),
        (4, 0),
        (None, 0),
        (5, None),
        (6, None),
    ]
    assert Counter(result_df.collect()) == Counter(expected)
    assert scan_texts(spark, []) == []


# Realistic license notices with fictional copyright holders. None is identical to a template.
BSD = """/* Copyright (c) 1998, 2011 The Regents of Quarzfeld University.
 * All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 *   * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *     disclaimer.
 *   * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *     following disclaimer in the documentation and/or other materials provided with the distribution.{}
 * THIS SOFTWARE IS PROVIDED BY THE REGENTS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. */"""
NO_ENDORSEMENT_CLAUSE = """
 *   * Neither the name of the University nor the names of its contributors may be used to endorse or promote products
 *     derived from this software without specific prior written permission."""
GNU = """# Frobnicate is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as
# published by the Free Software Foundation; either version {1}, or (at your option) any later version.
# See the GNU {0} for more details."""
NOTICES = {
    BSD.format(NO_ENDORSEMENT_CLAUSE): ["BSD-3-Clause"],
    BSD.format(""): ["BSD-2-Clause"],
    GNU.format("General Public License", "2"): ["GPL-2.0"],
    GNU.format("Lesser General Public License", "2.1 of the License"): ["LGPL-2.1"],
    GNU.format("Affero General Public Licence", "3"): ["AGPL-3.0"],
    "Licensed under the Eclipse Public License, Version 2.0": ["EPL-2.0"],
    "the Mozilla Public License Version 1.1": ["MPL-1.1"],
    "the GNU Library General Public License, version 2": ["LGPL-2.0"],
    "the Lesser General Public License v3": ["LGPL-3.0"],
    "// SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0"],
    "// SPDX-License-Identifier: (MIT OR LGPL-2.1-or-later)": ["MIT", "LGPL-2.1"],
    "GNU General Public License v3.0": ["GPL-3.0"],
    "Released under the GPLv2.": ["GPL-2.0"],
    "CC BY-NC 2.0": ["CC-BY-NC-2.0"],
    "a Creative Commons Attribution-Non-Commercial-NoDerivs 3.0 Unported License": [
        "CC-BY-NC-ND-3.0"
    ],
    "Copyright Frob Inc. All rights reserved. Licensed under the MIT license.": ["MIT"],
    f"MIT License {generate_text(1)} All rights reserved.": [
        "MIT",
        "All-Rights-Reserved",
    ],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: BUSL-1.1": ["BUSL-1.1"],
    '{"name": "frob", "license": "ISC"}': ["ISC"],
    "Frob is an MIT-licensed library.": ["MIT"],
    "Distributed under the terms of the GNU GPL.": ["GPL"],
    "Distributed under the GPL v3, see COPYING.": ["GPL-3.0"],
    "Distributed under the Modified BSD Licence.": ["BSD-3-Clause"],
    "under the terms of the Server Side Public License, version 1, as published": [
        "SSPL-1.0"
    ],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/deed.fr": [
        "CC-BY-NC-SA-4.0"
    ],
    "Creative Commons Legal Code\n\nAttribution-ShareAlike 3.0 Unported": [
        "CC-BY-SA-3.0"
    ],
    "See https://www.apache.org/licenses/LICENSE-2.0.txt": ["Apache-2.0"],
    "See https://opensource.org/licenses/MIT": ["MIT"],
    "© 2019 Quarzfeld GmbH. Alle Rechte vorbehalten.": ["All-Rights-Reserved"],
    "Its author has released it; it fell into the public domain.": [],
    "Frob is not licensed under the GNU General Public License v3.0. It is released under the MIT license.": [
        "MIT"
    ],
    "Frob is no longer distributed under the terms of the GNU GPL.": [],
    "The pictures are not covered by CC BY-NC 2.0": [],
    "Licensed under the MIT license, which is compatible with the GNU General Public License, version 2.": [
        "MIT"
    ],
    "Unlike the Mozilla Public License Version 1.1, the Apache License, Version 2.0 asks little.": [
        "Apache-2.0"
    ],
    "Not available. Under the GNU General Public License v3.0 you may ask for it.": [
        "GPL-3.0"
    ],
    "Do not remove. Released under the GPLv2.": ["GPL-2.0"],
    "Compatible with Frobnicate. Licensed under the MIT license.": ["MIT"],
    "the GNU General Public License, version 9": ["GPL"],
    "the Frobnicate Public License, Version 2.0": [],
    "the Frobnicate Software License 1.0": [],
    "SPDX-License-Identifier: Frob-2.0": [],
    "An Apache 2.0 server of the Apache Software Foundation is open to the general public.": [],
}


def test_detects_licenses_in_realistic_notices(spark):
    actual = [
        [match.license_id for match in row.matches]
        for row in scan_texts(spark, list(NOTICES))
    ]
    assert dict(zip(NOTICES, actual)) == NOTICES


def test_threshold_applies_to_short_templates(spark):
    actual = [
        scan_texts(spark, ["All rights are reserved"], threshold=threshold)[0].dice
        for threshold in (0.8, 0.6)
    ]
    assert actual == [None, pytest.approx(2 / 3)]


def reference_matches(
    text: str, templates: list[LicenseTemplate], threshold: float
) -> list[tuple]:
    """Score every template against every window and greedily select the best non-overlapping matches."""
    text_bigrams = list(pairwise(text.split()))
    bags = [Counter(pairwise(template.text.split())) for template in templates]
    candidates = []
    for (template_idx, (template, bag)), start in product(
        enumerate(zip(templates, bags)), range(len(text_bigrams))
    ):
        windows = [
            Counter(text_bigrams[start:stop])
            for stop in range(start + 1, len(text_bigrams) + 1)
        ]
        window = max(
            windows, key=lambda w: 2 * (w & bag).total() / (w.total() + bag.total())
        )
        overlap, total_size = window & bag, window.total() + bag.total()
        similar_templates = [
            other
            for other, other_bag in zip(templates, bags)
            if 3 * len(bag.keys() & other_bag) >= len(bag)
        ]
        distinguishing_sets = [
            {bigram for bigram in bag if set(bigram) - set(other.text.split())}
            for other in similar_templates
        ]
        has_required_words = set(template.names.split()) <= {
            word for bigram in overlap for word in bigram
        }
        is_unambiguous = has_required_words and all(
            2 * len(bigrams & overlap.keys()) >= len(bigrams)
            for bigrams in distinguishing_sets
        )
        if (
            text_bigrams[start] in bag
            and is_unambiguous
            and 2 * overlap.total() / total_size >= threshold
        ):
            candidates.append(
                (
                    total_size - 3 * overlap.total(),
                    -2 * overlap.total() / total_size,
                    template_idx,
                    start,
                    window.total(),
                )
            )
    selected = []
    for _, neg_dice, template_idx, start, length in sorted(candidates):
        if all(
            start + length <= offset or offset + num_words - 1 <= start
            for _, _, _, offset, num_words in selected
        ):
            selected.append(
                (*templates[template_idx][:2], -neg_dice, start, length + 1)
            )
    return sorted(selected, key=lambda match: match[3])


def test_disambiguation_of_similar_templates_matches_brute_force(spark):
    template_specs = {
        "one": ("a b c d a b", "d"),
        "two": ("a b c c a b", ""),
        "six": ("b c d a", "a"),
        "ten": ("d d b", ""),
    }
    templates = [
        LicenseTemplate(name, "custom", *spec) for name, spec in template_specs.items()
    ]
    rng = random.Random(1)
    fragments = ["a b", "c", "d a", "b c", "d", "a"]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(300)]
    expected = [reference_matches(text, templates, 0.7) for text in texts]
    assert {match[0] for matches in expected for match in matches} == set(
        template_specs
    )
    assert [
        row.matches
        for row in scan_texts(spark, texts, templates=templates, threshold=0.7)
    ] == expected
