"""Native operators keep Python out of the plan and let the scan prune columns."""


from intake.plans import claims, events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "ExistingRDD", "MapInPandas", "MapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_queries_have_no_python(spark, sf_small):
    for q in (claims.claims_parse, claims.claims_tier_summary, claims.lookup_enrich, claims.claims_provider_totals,
              events.json_flatten_tolerant, events.schema_drift, events.message_decode, events.json_path_extract):
        plan = _plan(q(spark, sf_small))
        assert not any(n in plan for n in PYTHON_NODES), q.__name__


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(claims.string_upper(spark, sf_small))
    assert "specialty" not in plan.split("ReadSchema")[1].split("\n")[0]
    tiers = _plan(claims.claims_tier_summary(spark, sf_small))
    pushed = tiers.split("PushedFilters: ")[1].split("]")[0]
    assert "Not(EqualTo(line,claim_id|" in pushed, "the header is removed by a filter pushed to the scan"
