"""Test record linkage against ground truth. All IDs are synthetic, and some are deliberately corrupted."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from quadrangle.plans.graduation.linkage import (
    graduate_record_linkage,
    estimate_link_probabilities,
    typed_record_linkage,
)
from quadrangle.plans.graduation.purge import remote_orphan_purge
from tests.support import sorted_rows, write_extracts


def mistype(rng, text):
    """Introduce a typo by substituting a digit, deleting it, or transposing it with the next one."""
    pos = rng.randrange(2, len(text) - 1)
    typo = rng.choice(
        [
            str((int(text[pos]) + 1) % 10) + text[pos + 1],
            text[pos + 1],
            text[pos + 1] + text[pos],
        ]
    )
    return text[:pos] + typo + text[pos + 2 :]


@pytest.fixture(scope="module")
def office(tmp_path_factory):
    """Write extracts with clean, reformatted and mistyped records.

    Return the data directory and a ground truth mapping from each record to its candidate, or None.
    """
    rng = random.Random(8)
    candidates, records, ground_truth = [], [], {}

    def random_digits(n):
        return "03" + "".join(rng.choices("0123456789", k=n - 2))

    def add_record(number, cpf, created_on, true_ra):
        sys_id = f"id{len(records)}"
        fields = {
            "u_ra": number,
            "u_cpf": cpf,
            "sys_created_on": f"{created_on} 10:00:00",
        }
        records.append({"sys_id": sys_id, "u_data_colacao_digital": "", **fields})
        ground_truth[sys_id] = true_ra

    for n in range(1200):
        number, imported_on = random_digits(12), date(2020, 1, 1) + timedelta(
            days=rng.randrange(200)
        )
        cpf = "99999999999" if n % 12 == 0 else random_digits(11)
        candidates.append(
            {"ra": f"R{n}", "mat_sn": number, "cpf": cpf, "dataimportacao": imported_on}
        )
        entered_ids = rng.choices(
            [
                (number, cpf),
                (number[1:] + " ", f"{cpf[:9]}-{cpf[9:]}"),
                (mistype(rng, number), cpf),
                (number, mistype(rng, cpf)),
                (number, None),
                (mistype(rng, number), mistype(rng, cpf)),
                (mistype(rng, number), None),
            ],
            [62, 10, 12, 5, 3, 4, 4],
        )[0]
        add_record(
            *entered_ids, imported_on + timedelta(days=rng.randrange(6)), f"R{n}"
        )
        if n % 10 == 0:
            add_record(
                random_digits(12),
                cpf,
                imported_on - timedelta(days=rng.randrange(30, 400)),
                None,
            )
            add_record(random_digits(12), random_digits(11), imported_on, None)
    add_record(None, "", "never", None)
    extracts = {"pres_201": candidates, "ead_192": candidates[:99], "colacao": records}
    return write_extracts(tmp_path_factory.mktemp("office"), **extracts), ground_truth


def test_linkage_has_high_precision_and_recall_despite_typos(spark, office):
    data_dir, ground_truth = office
    links = sorted_rows(
        graduate_record_linkage(spark, data_dir),
        "sys_id",
        "ra",
        "decision",
        "spare_from_purge",
    )
    assert len(links) == len(ground_truth)
    linked = {sys_id: ra for sys_id, ra, decision, _ in links if decision == "linked"}
    true_positives = sum(ground_truth[sys_id] == ra for sys_id, ra in linked.items())
    assert true_positives / len(linked) > 0.995
    assert (
        true_positives / sum(true_ra is not None for true_ra in ground_truth.values())
        > 0.99
    )
    exempt_ids = [sys_id for sys_id, _, _, is_exempt in links if is_exempt]
    assert len(exempt_ids) > 200 and sum(
        ground_truth[sys_id] is None for sys_id in exempt_ids
    ) < 0.02 * len(exempt_ids)


def test_purge_with_spare_mistyped_deletes_only_true_orphans(spark, office):
    data_dir, ground_truth = office
    deleted_ids = sorted_rows(
        remote_orphan_purge(spark, data_dir, spare_mistyped=True).filter("is_deleted"),
        "sys_id",
    )
    assert len(deleted_ids) > 230 and all(
        ground_truth[sys_id] is None for (sys_id,) in deleted_ids
    )


def test_linkage_with_hot_keys_matches_all_pairs_comparison(
    spark, tmp_path, spread_out
):
    rng = random.Random(4)

    def random_id():
        return rng.choices([None, "1111", "".join(rng.choices("123", k=4))], [1, 2, 3])[
            0
        ]

    def random_person():
        return (
            random_id(),
            random_id(),
            rng.choice([None, *(date(2020, 1, day) for day in (1, 5, 20))]),
        )

    def compare_ids(left, right):
        if not (left and right):
            return "missing"
        variants = [
            {text[:pos] + text[pos + 1 :] for pos in range(len(text) + 1)}
            for text in (left, right)
        ]
        return (
            "same"
            if left == right
            else "near" if variants[0] & variants[1] else "different"
        )

    candidates = [random_person() for _ in range(90)]
    records = [random_person() for _ in range(70)]
    patterns = defaultdict(dict)
    for sys_id, (*record_ids, created_on) in enumerate(records):
        for ra, (*candidate_ids, imported_on) in enumerate(candidates):
            timing = (
                "same"
                if created_on
                and imported_on
                and 0 <= (created_on - imported_on).days <= 7
                else "different"
            )
            if {"same", "near"} & set(
                pattern := tuple(map(compare_ids, record_ids, candidate_ids))
            ):
                patterns[str(sys_id)][str(ra)] = (
                    *pattern,
                    timing if created_on and imported_on else "missing",
                )
    probabilities = estimate_link_probabilities(
        Counter(pattern for by_ra in patterns.values() for pattern in by_ra.values()),
        70,
        90,
    )

    data_dir = write_extracts(
        tmp_path,
        pres_201=[
            {"ra": str(n), "mat_sn": a, "cpf": b, "dataimportacao": day}
            for n, (a, b, day) in enumerate(candidates)
        ],
        colacao=[
            {
                "sys_id": str(n),
                "u_ra": a,
                "u_cpf": b,
                "sys_created_on": f"{day} 10:00:00",
            }
            for n, (a, b, day) in enumerate(records)
        ],
    )
    for link in graduate_record_linkage(spark, data_dir).collect():
        scores = {
            ra: probabilities[pattern] for ra, pattern in patterns[link.sys_id].items()
        } or {None: 0.0}
        assert link.match_probability == max(scores.values()) == scores[link.ra]


def test_typed_record_linkage_links_most_records_by_id_similarity(spark, test_data):
    links = typed_record_linkage(spark, str(test_data / "sf0.01")).collect()
    linked = [link for link in links if link.decision == "linked"]
    assert 0.65 < len(linked) / len(links) < 0.85
    assert all(
        link.decision != "unlinked"
        for link in links
        if link.number_agreement == link.cpf_agreement == "near"
    )


def test_graduate_record_linkage_avoids_broadcast_joins_even_on_small_inputs(
    spark, office, broadcast_joins
):
    data_dir, _ = office
    assert broadcast_joins(graduate_record_linkage(spark, data_dir)) == []


def test_typed_record_linkage_avoids_broadcast_joins_even_on_small_inputs(
    spark, tmp_path, broadcast_joins
):
    data_dir = write_extracts(
        tmp_path,
        pres_201=[{"ra": "R1", "mat_sn": "314159", "cpf": "271828"}],
        colacao_digitada=[{"entry_id": 1, "u_ra": "314195", "u_cpf": "271828"}],
    )
    links_df = typed_record_linkage(spark, data_dir)
    assert broadcast_joins(links_df) == []
    assert sorted_rows(
        links_df, "entry_id", "ra", "number_agreement", "cpf_agreement"
    ) == [(1, "R1", "near", "same")]
