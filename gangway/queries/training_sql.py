"""DuckDB SQL equivalent of the only query in ``gangway.queries.training`` that does not depend on random shuffling."""

CLASS_WEIGHTS = """
SELECT passenger_id, survived,
    count(*) OVER () / (count(DISTINCT survived) OVER () * count(*) OVER (PARTITION BY survived)) AS weight
FROM passengers_train"""
