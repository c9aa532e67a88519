"""DuckDB SQL reference queries for ``orgdata.queries.accounts``."""

from orgdata.queries.changes_sql import ENGAGEMENT_MERGE
from orgdata.queries.sql_terms import IS_EMAIL, normalize_text, with_table_override
from orgdata.settings import DEMO

ROOT = f"'{DEMO.root_dn}'"
INACTIVE = f"'{DEMO.inactive_dn}'"
IS_CONTAINER = "lower(object_class) = 'organizationalunit'"

_CONTAINERS = f"SELECT lower(dn) FROM directory_objects WHERE {IS_CONTAINER}"


def sanitize_name(text: str) -> str:
    accented = "àáâãäçèéêëìíîïðñòóôõöùúûüýÿþ"
    unaccented = "aaaaaceeeeiiiidnooooouuuuyyp"
    replaced = f"replace(replace(replace({text}, ',', ''), 'ß', 'ss'), 'ẞ', 'ss')"
    return f"translate({replaced}, '{accented}{accented.upper()}', '{unaccented}{unaccented}')"


def target_dn(path: str) -> str:
    segments = (
        rf"list_filter(string_split({sanitize_name(path)}, '\'), lambda s: s != '')"
    )
    return f"""CASE WHEN len({segments}) > 0
        THEN 'OU=' || array_to_string(list_reverse({segments}), ',OU=') || ',' || {ROOT} END"""


def _mask_escapes(dn: str) -> str:
    """Return SQL that masks escape sequences in a DN, so all remaining commas are separators."""
    return rf"regexp_replace({dn}, '\\.', '__', 'gs')"


def _first_component(dn: str) -> str:
    return f"left({dn}, strpos({_mask_escapes(dn)}, ',') - 1)"


def parent_dn(dn: str) -> str:
    return f"substr({dn}, nullif(strpos({_mask_escapes(dn)}, ','), 0) + 1)"


def ancestors(dn: str) -> str:
    return f"""[lower({dn}[i + 1:]) FOR i IN range(1, length({dn}) + 1)
        IF {dn}[i] = ',' AND {_mask_escapes(dn)}[i] = ',']"""


ACCOUNT_TARGET_DN = f"""
SELECT account_id, {sanitize_name("org_path")} AS clean_path, {target_dn("org_path")} AS target_dn,
    {parent_dn("dn")} AS parent_dn
FROM accounts
"""

PLACEMENT_PLAN = f"""
SELECT *, CASE WHEN action = 'move_to_inactive' THEN {INACTIVE}
    WHEN action IN ('move', 'create_and_move') THEN target_dn END AS destination_dn
FROM (
    SELECT account_id,
        CASE WHEN target_dn IS NULL THEN 'skip_no_org'
            WHEN NOT enabled AND lower(parent_dn) = lower({INACTIVE}) THEN 'skip_inactive'
            WHEN NOT enabled AND lower(parent_dn) = lower({ROOT}) THEN 'move_to_inactive'
            WHEN lower(parent_dn) = lower(target_dn) THEN 'already_placed'
            WHEN lower(target_dn) IN ({_CONTAINERS}) THEN 'move'
            ELSE 'create_and_move' END AS action,
        parent_dn, target_dn
    FROM accounts JOIN ({ACCOUNT_TARGET_DN}) USING (account_id)
    WHERE list_contains({ancestors("dn")}, lower({ROOT}))
)
"""


def _missing_containers(plan_sql: str) -> str:
    return rf"""
    WITH paths AS (
        SELECT DISTINCT [s FOR s IN string_split(org_path, '\') IF {sanitize_name("s")} != ''] AS spelt
        FROM accounts JOIN ({plan_sql}) USING (account_id) WHERE action = 'create_and_move'
    ),
    prefixes AS (
        SELECT array_to_string(spelt[:depth], '\') AS prefix, spelt[depth] AS piece, depth
        FROM (SELECT spelt, generate_subscripts(spelt, 1)::INT AS depth FROM paths)
    )
    SELECT dn, {parent_dn("dn")} AS parent_dn, {sanitize_name("min(piece)")} AS name,
        min(piece) AS display_name, depth
    FROM (SELECT *, lower({target_dn("prefix")}) AS dn FROM prefixes)
    WHERE dn NOT IN ({_CONTAINERS})
    GROUP BY dn, depth
    """


def moved_accounts(plan_sql: str) -> str:
    return f"""
    SELECT account_id, login, destination_dn IS NOT NULL AS moves,
        coalesce(a.dn[:strpos({_mask_escapes("a.dn")}, ',')] || destination_dn, a.dn) AS dn
    FROM accounts a LEFT JOIN ({plan_sql}) USING (account_id)
    """


MISSING_CONTAINERS = _missing_containers(PLACEMENT_PLAN)

PRUNE_EMPTY_CONTAINERS = f"""
WITH objects AS (
    SELECT *, {ancestors("dn")} AS above,
        NOT {IS_CONTAINER} OR lower(dn) = lower({INACTIVE}) OR dn ILIKE '%OU=DI,%' AS keeps
    FROM directory_objects
)
SELECT dn, name, list_position(above, lower({ROOT})) AS depth
FROM objects
WHERE NOT keeps AND depth IS NOT NULL AND lower(dn) NOT IN (
    SELECT unnest(above) FROM objects WHERE keeps
    UNION
    SELECT unnest({ancestors("dn")}) FROM accounts
)
"""


def _reconciled(plan_sql: str) -> str:
    objects_sql = """FROM directory_objects
        UNION ALL SELECT dn, 'organizationalUnit', name, display_name FROM created"""
    prune_sql = with_table_override(
        "directory_objects", objects_sql, PRUNE_EMPTY_CONTAINERS
    )
    return f"""
    WITH moved AS ({moved_accounts(plan_sql)}), created AS ({_missing_containers(plan_sql)}),
    removed AS ({with_table_override("accounts", "FROM moved", prune_sql)})
    SELECT 'account' AS kind, account_id, lower(dn) AS dn, if(moves, 'moved', 'kept') AS outcome
    FROM moved
    UNION ALL
    SELECT if({IS_CONTAINER}, 'container', 'other'), NULL, lower(dn),
        if(dn IN (SELECT dn FROM removed), 'removed', 'kept')
    FROM directory_objects
    UNION ALL
    SELECT 'container', NULL, dn, 'created' FROM created
    """


ACCOUNT_RECONCILE_JOB = _reconciled(PLACEMENT_PLAN)

SINGLE_ACCOUNT_JOB = f"""
WITH chosen AS (
    FROM ({PLACEMENT_PLAN}) WHERE action = 'create_and_move' ORDER BY account_id LIMIT 1
)
FROM ({_reconciled("FROM chosen")}) WHERE outcome != 'kept' AND EXISTS (FROM chosen)
"""

_NON_CONFLICTING_MOVES = f"""
WITH moved AS (FROM ({moved_accounts(PLACEMENT_PLAN)}) WHERE moves),
free AS (
    FROM moved
    WHERE lower(dn) NOT IN (
        SELECT lower(dn) FROM accounts UNION ALL SELECT lower(dn) FROM directory_objects
    )
    QUALIFY count(*) OVER (PARTITION BY lower(dn)) = 1
)
FROM ({PLACEMENT_PLAN}) SEMI JOIN free USING (account_id)
"""

DIRECTORY_CHANGE_FILE_JOB = f"""
WITH allowed AS ({_NON_CONFLICTING_MOVES}),
removed AS ({with_table_override("accounts", moved_accounts("FROM allowed"), PRUNE_EMPTY_CONTAINERS)}),
changes AS (
    SELECT 1 AS phase, depth AS wave, 'add' AS change_type, dn, 'OU=' || name AS rdn, display_name,
        NULL AS new_superior
    FROM ({_missing_containers("FROM allowed")})
    UNION ALL
    SELECT 2, 0, 'moddn', lower(dn), {_first_component("dn")}, NULL, lower(destination_dn)
    FROM accounts JOIN allowed USING (account_id)
    UNION ALL
    SELECT 3, -depth, 'delete', lower(dn), {_first_component("dn")}, NULL, NULL FROM removed
)
SELECT row_number() OVER (ORDER BY phase, wave, dn, rdn, new_superior) AS position,
    * EXCLUDE (phase, wave)
FROM changes
"""

RECONCILE_SUMMARY = f"""
WITH counted AS (
    SELECT unnest(['accounts', action]) AS metric FROM ({PLACEMENT_PLAN})
    UNION ALL
    SELECT kind || 's_' || outcome FROM ({ACCOUNT_RECONCILE_JOB})
)
SELECT metric, (SELECT count(*) FROM counted c WHERE c.metric = m.metric) AS total
FROM unnest([
    'accounts', 'skip_no_org', 'skip_inactive', 'move_to_inactive', 'already_placed', 'move',
    'create_and_move', 'accounts_moved', 'containers_created', 'containers_removed'
]) m(metric)
"""

CONTAINER_SCOPE_COUNTS = f"""
WITH entries AS (
    SELECT {ancestors("dn")} AS above, true AS is_account, enabled FROM accounts
    UNION ALL
    SELECT {ancestors("dn")}, false, NULL FROM directory_objects
),
found AS (SELECT *, unnest(above) AS container, generate_subscripts(above, 1) AS steps FROM entries)
SELECT dn, count(*) FILTER (is_account AND steps = 1) AS direct_accounts,
    count(*) FILTER (NOT is_account AND steps = 1) AS direct_objects,
    count(*) FILTER (is_account) AS subtree_accounts,
    count(*) FILTER (NOT enabled) AS subtree_disabled
FROM directory_objects LEFT JOIN found ON container = lower(dn)
WHERE {IS_CONTAINER} GROUP BY dn
"""

CONTAINER_NAME_COLLISIONS = f"""
SELECT *, count(*) OVER same AS unit_count, count(DISTINCT path) OVER same AS spellings
FROM (SELECT unit_id, path, lower({target_dn("path")}) AS target_dn FROM units)
WHERE target_dn IS NOT NULL
WINDOW same AS (PARTITION BY target_dn)
QUALIFY unit_count > 1
"""

ACCOUNT_MOVE_CONFLICTS = f"""
SELECT account_id, login, lower(dn) AS final_dn, count(*) FILTER (moves) OVER same AS movers,
    count(*) FILTER (NOT moves) OVER same AS residents
FROM (
    {moved_accounts(PLACEMENT_PLAN)}
    UNION ALL SELECT NULL, NULL, false, dn FROM directory_objects
)
WINDOW same AS (PARTITION BY lower(dn))
QUALIFY moves AND movers + residents > 1
"""

ACCOUNT_EMPLOYMENT_CHECK = f"""
WITH owned AS (
    SELECT account_id, enabled, org_path, count(DISTINCT m.person_id) AS owners,
        if(owners = 1, min(m.person_id), NULL) AS owner
    FROM accounts
    LEFT JOIN (FROM addresses SEMI JOIN persons USING (person_id) WHERE {IS_EMAIL}) m
        ON {normalize_text("value")} = lower(login || '@{DEMO.mail_domain}')
    GROUP BY account_id, enabled, org_path
)
SELECT account_id, owner AS person_id, enabled,
    CASE WHEN owners = 0 THEN 'no_owner' WHEN owners > 1 THEN 'several_owners'
        WHEN NOT EXISTS (FROM engagements e WHERE e.person_id = owner) THEN 'no_job'
        WHEN EXISTS (
            FROM engagements e JOIN units USING (unit_id)
            WHERE e.person_id = owner AND {normalize_text("path")} = {normalize_text("org_path")}
        ) THEN 'ok'
        ELSE 'path_differs' END AS status
FROM owned
"""

PLACEMENT_FROM_JOBS = f"""
WITH homes AS (
    SELECT person_id, arg_min(path, engagement_id) AS home
    FROM ({ENGAGEMENT_MERGE}) JOIN units USING (unit_id)
    WHERE is_primary AND path IS NOT NULL GROUP BY ALL
),
refreshed AS (
    SELECT a.* REPLACE (coalesce(home, a.org_path) AS org_path), a.org_path AS stored_path
    FROM accounts a
    JOIN ({ACCOUNT_EMPLOYMENT_CHECK}) USING (account_id) LEFT JOIN homes USING (person_id)
)
SELECT account_id, org_path, org_path IS DISTINCT FROM stored_path AS path_changed,
    action, destination_dn
FROM refreshed JOIN ({with_table_override("accounts", "FROM refreshed", PLACEMENT_PLAN)}) USING (account_id)
"""
