"""Reference implementations of the statistical analyses, using textbook definitions on lists of report rows."""

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np

from reportlift.config import MIN_IMPS
from reportlift.functions.text import WHITE_SPACE
from reportlift.schema import ARMS, PLACEMENT, RATES, VARIANT_KEY


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def result_row(key: tuple, **values: object) -> dict:
    """Return a result row for a test or a variant."""
    return dict(zip(VARIANT_KEY, key, strict=False), **values)


def group_by_variant(rows: list[dict]) -> dict[tuple, list[dict]]:
    def get_variant_key(row: dict) -> tuple:
        return (
            row["report_type"],
            *[part.strip(WHITE_SPACE) for part in row["debug"].rsplit("/", 1)],
        )

    return group_by(
        [
            row
            for row in rows
            if "/" in (row["debug"] or "") and row["debug"][-1] != "/"
        ],
        get_variant_key,
    )


def qualified_variants(rows: list[dict]) -> dict[tuple, list[dict]]:
    return {
        key: group
        for key, group in group_by_variant(rows).items()
        if any((row["imps"] or 0) > MIN_IMPS for row in group)
    }


def paired_arms(rows: list[dict]) -> dict[tuple, list[list[dict]]]:
    """Return the default and the active rows of each test in which both arms qualify."""
    qualified = qualified_variants(rows)
    tests = {
        key[:2]
        for key in qualified
        if all((*key[:2], arm) in qualified for arm in ARMS)
    }
    return {test: [qualified[*test, arm] for arm in ARMS] for test in tests}


def non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def two_sided_t_p_value(statistic: float, dof: float) -> float:
    """Integrate the density of Student's t over both tails, after substituting t = sqrt(dof) / tan(x)."""
    nodes, weights = _QUADRATURE
    upper = math.atan2(math.sqrt(dof), abs(statistic))
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    unit_nodes = (nodes + 1) / 2
    return (
        scale
        * upper
        * float(
            np.sum(
                2 * weights * unit_nodes**3 * np.sin(upper * unit_nodes**4) ** (dof - 1)
            )
        )
    )


_QUADRATURE = np.polynomial.legendre.leggauss(400)


def welch_tests(rows: list[dict]) -> list[dict]:
    results = []
    for test, arms in paired_arms(rows).items():
        for metric in RATES:
            default, active = samples = [non_null_values(arm, metric) for arm in arms]
            if min(map(len, samples)) < 2 or all(
                len(set(sample)) == 1 for sample in samples
            ):
                continue
            mean_vars = [
                statistics.variance(sample) / len(sample) for sample in samples
            ]
            difference = statistics.fmean(active) - statistics.fmean(default)
            std_error = math.sqrt(sum(mean_vars))
            dof = sum(mean_vars) ** 2 / (
                mean_vars[0] ** 2 / (len(default) - 1)
                + mean_vars[1] ** 2 / (len(active) - 1)
            )
            results.append(
                result_row(
                    test, metric=metric, default_n=len(default), active_n=len(active)
                )
                | {"difference": difference, "std_error": std_error, "degrees": dof}
                | {"p_value": two_sided_t_p_value(difference / std_error, dof)}
            )
    for family in group_by(results, lambda result: result["metric"]).values():
        family.sort(key=lambda result: result["p_value"])
        scaled_p_values = [
            result["p_value"] * len(family) / rank
            for rank, result in enumerate(family, 1)
        ]
        for index, result in enumerate(family):
            result["q_value"] = min(scaled_p_values[index:])
    return results


def raked_cpm(rows: list[dict], iterations: int = 10) -> list[dict]:
    results = []
    for test, all_arms in paired_arms(rows).items():
        arms = [[row for row in arm if row["cpm"] is not None] for arm in all_arms]
        if not all(arms):
            continue
        targets = {
            column: Counter(row[column] for arm in arms for row in arm)
            for column in PLACEMENT
        }
        means = []
        for arm in arms:
            weights = np.ones(len(arm))
            for column in PLACEMENT * iterations:
                for value, indices in group_by(
                    range(len(arm)), [row[column] for row in arm].__getitem__
                ).items():
                    weights[indices] *= targets[column][value] / weights[indices].sum()
            means.append(
                float(np.average(non_null_values(arm, "cpm"), weights=weights))
            )
        default, active = means
        delta_pct = (active - default) / default * 100 if default else None
        results.append(
            result_row(
                test, default_cpm=default, active_cpm=active, cpm_delta_pct=delta_pct
            )
        )
    return results


def robust_cpm(rows: list[dict]) -> list[dict]:
    results = []
    for variant, variant_rows in qualified_variants(rows).items():
        values = np.array(
            [value for value in non_null_values(variant_rows, "cpm") if value > 0]
        )
        if not len(values):
            continue
        location = median = float(np.median(values))
        scale = 1.4826 * np.median(abs(values - median))
        low, high = values.min(), values.max()
        for _ in range(80 if scale else 0):
            location = float(low + high) / 2
            huber_score = np.clip((values - location) / scale, -1.345, 1.345).sum()
            low, high = (location, high) if huber_score > 0 else (low, location)
        results.append(
            result_row(variant, value_count=len(values), mean_cpm=float(values.mean()))
            | {"median_cpm": median, "robust_cpm": location}
        )
    return results


def price_index(rows: list[dict], penalty: float = 5.0) -> list[dict]:
    """Solve the ridge regression for all site and date effects at once."""
    results = []
    valid_rows = [
        row
        for row in rows
        if (row["cpm"] or 0) > 0 and row["site"] is not None and row["date"]
    ]
    for report_type, report_rows in group_by(
        valid_rows, lambda row: row["report_type"]
    ).items():
        cells = group_by(report_rows, lambda row: (row["site"], row["date"]))
        log_cpms = {
            cell: statistics.fmean(map(math.log, non_null_values(group, "cpm")))
            for cell, group in cells.items()
        }
        grand_mean = statistics.fmean(log_cpms.values())
        effect_index = {
            effect: index
            for index, effect in enumerate(
                {effect for cell in cells for effect in cell}
            )
        }
        normal_matrix = penalty * np.eye(len(effect_index))
        rhs = np.zeros(len(effect_index))
        for cell, log_cpm in log_cpms.items():
            indices = [effect_index[effect] for effect in cell]
            normal_matrix[np.ix_(indices, indices)] += 1
            rhs[indices] += log_cpm - grand_mean
        effects = np.linalg.solve(normal_matrix, rhs)
        results += [
            {"report_type": report_type, "date": day, "site_count": len(day_cells)}
            | {
                "raw_index": math.exp(
                    statistics.fmean(log_cpms[cell] for cell in day_cells) - grand_mean
                )
            }
            | {"price_index": math.exp(effects[effect_index[day]])}
            for day, day_cells in group_by(cells, lambda cell: cell[1]).items()
        ]
    return results


def interference_groups(rows: list[dict]) -> list[dict]:
    site_days_by_test = defaultdict(set)
    tests_by_site_day = defaultdict(set)
    for variant, variant_rows in group_by_variant(rows).items():
        valid_rows = [
            row for row in variant_rows if row["site"] is not None and row["date"]
        ]
        site_days_by_test[variant[:2]] |= {
            (row["report_type"], row["site"], row["date"]) for row in valid_rows
        }
    for test, site_days in site_days_by_test.items():
        for site_day in site_days:
            tests_by_site_day[site_day].add(test)

    results, unvisited = [], set(site_days_by_test)
    while unvisited:
        component = [unvisited.pop()]
        for test in component:
            neighbours = {
                other
                for key in site_days_by_test[test]
                for other in tests_by_site_day[key]
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        results += [
            result_row(test, group_key=min(component)[1], group_size=len(component))
            for test in component
        ]
    return results


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float(np.mean(np.sign(scores[labels, None] - scores[None, ~labels])) + 1) / 2


def best_kmeans_cost(points: np.ndarray, n_clusters: int, n_init: int = 100) -> float:
    """Return the lowest cost that Lloyd's algorithm reaches over ``n_init`` random initialisations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
