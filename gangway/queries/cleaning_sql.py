"""DuckDB reference SQL for ``gangway.queries.cleaning``. Nearest neighbours are found by brute force."""

from gangway.queries.inputs_sql import (
    AGE_GROUP,
    TRAIN_AND_SCORE,
    FAMILY_SIZE,
    FARE_EDGES,
    FARE_PER_PERSON,
    FARE_RANGE,
    FARE_RANGE_INDEX,
    PCLASS_SEX,
    SCORE,
    TICKET_NUMBER,
    TICKET_PREFIX,
    TITLE,
    TRAIN,
)

_ESTIMATED_AGES = f"""(
    SELECT source, pclass, sibsp, parch, fare, list_avg(list_transform(nearest, lambda d: d.age)) AS estimate,
        list_transform(nearest, lambda d: d.id) AS donor_ids
    FROM (
        SELECT q.*, min({{
            'distance': round(((q.pclass - d.pclass) ** 2 + (q.sibsp - d.sibsp) ** 2 + (q.parch - d.parch) ** 2
                + coalesce((q.fare - d.fare) ** 2, 0)) / (3 + (q.fare - d.fare IS NOT NULL)::INT), 8),
            'id': d.passenger_id, 'age': d.age}}, 5) AS nearest
        FROM (SELECT DISTINCT source, pclass, sibsp, parch, fare FROM {TRAIN_AND_SCORE} WHERE age IS NULL) q
        JOIN {TRAIN_AND_SCORE} d ON d.source = q.source AND d.age IS NOT NULL
        GROUP BY q.source, q.pclass, q.sibsp, q.parch, q.fare))"""

_WITH_AGE_ESTIMATES = f"""(
    SELECT p.*, e.estimate, e.donor_ids FROM {TRAIN_AND_SCORE} p LEFT JOIN {_ESTIMATED_AGES} e
    ON p.source = e.source AND p.pclass = e.pclass AND p.sibsp = e.sibsp AND p.parch = e.parch
        AND p.fare IS NOT DISTINCT FROM e.fare)"""

_CLEANED = f"""(
    SELECT p.* REPLACE (
            coalesce(age, estimate) AS age,
            coalesce(fare, median(fare) OVER (PARTITION BY source, pclass)) AS fare,
            coalesce(cabin, 'Unknown') AS cabin,
            coalesce(embarked, port) AS embarked),
        CASE WHEN cabin GLOB '[ABC]*' THEN 'ABC' WHEN cabin GLOB '[DE]*' THEN 'DE' WHEN cabin GLOB '[FG]*' THEN 'FG'
        END AS deck
    FROM {_WITH_AGE_ESTIMATES} p LEFT JOIN (
        SELECT source, embarked AS port FROM {TRAIN_AND_SCORE} WHERE embarked IS NOT NULL GROUP BY source, embarked
        QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, embarked) = 1) USING (source))"""

ENGINEERED = f"""(
    SELECT source, passenger_id, survived, pclass, sex, age, fare, deck, embarked, {FAMILY_SIZE} AS family_size,
        CASE WHEN family_size <= 1 THEN 'Single' WHEN family_size <= 4 THEN 'Small_Family' ELSE 'Large_Family'
        END AS family_type,
        (family_size = 1)::INT AS is_alone, {FARE_PER_PERSON} AS fare_per_person, {FARE_RANGE} AS fare_range,
        {AGE_GROUP} AS age_group, {TITLE} AS title, number AS ticket_number,
        nullif(count(number) OVER (PARTITION BY source, number), 0) AS ticket_group_size,
        {PCLASS_SEX} AS pclass_sex, coalesce(age_group, 'nan') || '_' || pclass AS age_pclass
    FROM (SELECT *, {TICKET_NUMBER} AS number, {FARE_EDGES} OVER (PARTITION BY source) AS edges FROM {_CLEANED}))"""

IMPUTE_AGE_KNN = f"""
SELECT passenger_id, estimate AS age, coalesce(donor_ids, []) AS donor_ids
FROM {_WITH_AGE_ESTIMATES} p WHERE source = 'train' AND p.age IS NULL"""

IMPUTE_FARE_BY_CLASS = f"""
SELECT passenger_id, pclass, coalesce(p.fare, class_median) AS fare, class_median, p.fare IS NULL AS was_missing
FROM (SELECT *, median(fare) OVER (PARTITION BY pclass) AS class_median FROM {TRAIN}) p"""

IMPUTE_TRAINING_MEDIANS = f"""
SELECT passenger_id,
    coalesce(age, (SELECT median(age) FROM {TRAIN})) AS age,
    coalesce(fare, (SELECT median(fare) FROM {TRAIN})) AS fare,
    coalesce({FARE_PER_PERSON}, (SELECT median({FARE_PER_PERSON}) FROM {TRAIN})) AS fare_per_person,
    coalesce(sex, 'missing') AS sex, coalesce(cabin, 'missing') AS cabin, coalesce(embarked, 'missing') AS embarked
FROM {SCORE}"""

CLEAN_MISSING_VALUES = (
    f"SELECT source, passenger_id, age, fare, cabin, deck, embarked FROM {_CLEANED}"
)

ENGINEER_FEATURES = f"SELECT * EXCLUDE (survived) FROM {ENGINEERED}"

FARE_QUANTILE_BINS = f"""
SELECT passenger_id, fare, {FARE_RANGE} AS fare_range, edges[{FARE_RANGE_INDEX}] AS lower_edge,
    edges[{FARE_RANGE_INDEX} + 1] AS upper_edge
FROM (SELECT *, (SELECT {FARE_EDGES} FROM {TRAIN}) AS edges FROM {TRAIN})"""

TICKET_GROUP_SIZES = f"""
SELECT *, nullif(count(ticket_number) OVER (PARTITION BY ticket_number), 0) AS ticket_group_size
FROM (SELECT passenger_id, {TICKET_NUMBER} AS ticket_number FROM passengers_train)"""

TICKET_PREFIXES = f"""
SELECT *, count(*) OVER (PARTITION BY source, raw_prefix) AS prefix_rows,
    CASE WHEN prefix_rows < 20 THEN 'RARE' ELSE raw_prefix END AS ticket_prefix
FROM (SELECT source, passenger_id, {TICKET_PREFIX} AS raw_prefix FROM {TRAIN_AND_SCORE})"""

FAMILY_SURVIVAL_RATE = f"""
WITH named AS (SELECT *, nullif(trim(regexp_extract(full_name, '^([^,]*),', 1), ' '), '') AS surname FROM {TRAIN_AND_SCORE})
SELECT p.source, p.passenger_id, p.surname, count(r.survived) AS labelled_relatives,
    coalesce(avg(r.survived), (SELECT avg(survived) FROM passengers_train)) AS family_survival_rate
FROM named p LEFT JOIN named r ON r.source = 'train' AND r.surname = p.surname AND r.ticket = p.ticket
    AND (p.source = 'score' OR r.passenger_id != p.passenger_id)
GROUP BY p.source, p.passenger_id, p.surname"""

_ALL_PASSENGERS_CTE = """people AS (
    SELECT 'train' AS source, * FROM passengers_train
    UNION ALL BY NAME SELECT 'score' AS source, * FROM passengers_score
)"""

EXTENDED_FAMILY_REPORT = rf"""
WITH RECURSIVE {_ALL_PASSENGERS_CTE}, named AS (
    SELECT *, source || passenger_id AS person,
        if(contains(full_name, ','), nullif(trim(split_part(full_name, ',', 1), ' '), ''), NULL) AS surname,
        regexp_extract_all(regexp_extract(full_name, '\(([^)]*)\)', 1), '[^ ]+')[-1] AS maiden_name
    FROM people
), ties AS (
    SELECT person, name, unnest([1, 2]) AS kind, unnest([ticket, cabin]) AS shared
    FROM (SELECT *, unnest([surname, maiden_name]) AS name FROM named)
), links AS MATERIALIZED (
    SELECT DISTINCT unnest([person, hub]) AS one, unnest([hub, person]) AS other
    FROM (SELECT person, min(person) OVER (PARTITION BY name, kind, shared) AS hub
        FROM ties WHERE name != '' AND shared != '')
), reachable(person, target) AS (
    SELECT person, person FROM named
    UNION
    SELECT other, target FROM reachable JOIN links ON person = one WHERE target < other
)
SELECT source, passenger_id, surname, maiden_name, min(passenger_id) OVER kin AS family_id,
    count(*) OVER kin AS members, count(*) FILTER (source = 'train') OVER kin AS labelled_members,
    count(*) FILTER (age > 0 AND age <= 12) OVER kin AS children, count(DISTINCT surname) OVER kin AS surnames
FROM named JOIN (SELECT person, min(target) AS root FROM reachable GROUP BY person) USING (person)
WINDOW kin AS (PARTITION BY root)
"""

CABIN_LOCATION_FEATURES = f"""
WITH {_ALL_PASSENGERS_CTE}, pieces AS (
    SELECT source, passenger_id, unnest(string_split(cabin, ' ')) AS piece,
        generate_subscripts(string_split(cabin, ' '), 1) AS place
    FROM people
), held AS (
    SELECT source, passenger_id, piece[1] AS deck_letter, try_cast(piece[2:] AS INT) AS room_number, min(place) AS place
    FROM pieces WHERE regexp_full_match(piece, '[A-Z][0-9]{{1,9}}') GROUP BY ALL
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY source, passenger_id) AS rooms,
        (dense_rank() OVER (deck ORDER BY room_number) - 1) / count(DISTINCT room_number) OVER deck AS deck_position
    FROM held WINDOW deck AS (PARTITION BY source, deck_letter)
    QUALIFY place = min(place) OVER (PARTITION BY source, passenger_id)
), mates AS (
    SELECT source, a.passenger_id, count(DISTINCT b.passenger_id) - 1 AS cabin_mates
    FROM held a JOIN held b USING (source, deck_letter, room_number) GROUP BY ALL
)
SELECT source, passenger_id, coalesce(rooms, 0)::INT AS rooms, deck_letter, room_number,
    ['even', 'odd'][room_number % 2 + 1] AS side, deck_position, cabin_mates
FROM people LEFT JOIN firsts USING (source, passenger_id) LEFT JOIN mates USING (source, passenger_id)
"""
