"""Leave-one-out influence of members on outlier groups whose features derive from member totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.functions.sql import OUTLIER, aliased_columns, quote, squared_distance
from shoal.operators.joins import lookup_join
from shoal.operators.model import DensityModel
from shoal.operators.ordering import top_rows
from shoal.operators.segmentation import Segmentation
from shoal.operators.staging import materialize


def find_most_influential(
    groups: Segmentation,
    members: DataFrame,
    member_key: str,
    features: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the `count` members of each outlier group whose removal would shift it the most.

    `members` contains the group key, `member_key` and additive measures. `features` are aliased SQL
    expressions that compute the group's features from the summed measures. In the result, `shift` is
    the distance moved in z-score units and `cluster_without` is the group's cluster without the member.
    Both are null if no usable features would remain; such members rank first.
    """
    key, scale = groups.space.key, groups.space.scale
    keys = [quote(key), quote(member_key)]
    measures = [column for column in members.columns if column not in (key, member_key)]
    origin = {
        f"_origin{axis}": quote(column) for axis, column in enumerate(scale.columns)
    }

    outliers = groups.points.filter(f"cluster = {OUTLIER}").select(
        quote(key), *aliased_columns(**origin)
    )
    outlier_members = lookup_join(
        members, groups.space.points.derive(outliers), [key], null_safe=True
    )
    group_totals = materialize(
        outlier_members.groupBy(quote(key)).agg(
            *aliased_columns(
                **{f"_all_{measure}": f"sum({measure})" for measure in measures}
            )
        )
    )
    leave_one_out_exprs = [
        f"_all_{measure} - coalesce({measure}, 0) AS {measure}" for measure in measures
    ]
    leave_one_out = lookup_join(
        outlier_members, group_totals, [key], null_safe=True
    ).selectExpr(*keys, *origin, *leave_one_out_exprs)
    scaled = scale.apply(leave_one_out.selectExpr(*keys, *origin, *features))

    shift_expr = (
        f"sqrt({squared_distance(list(origin), list(origin.values()))}) AS shift"
    )
    shifts = scaled.selectExpr(*keys, *map(quote, scale.features), shift_expr)
    top_members = top_rows(
        shifts, [key], f"shift DESC NULLS FIRST, {quote(member_key)}", count
    )
    assigned = DensityModel.of(groups).assign(top_members)
    return assigned.selectExpr(
        keys[0],
        "rank",
        keys[1],
        "shift",
        "if(shift IS NULL, null, cluster) AS cluster_without",
    )
