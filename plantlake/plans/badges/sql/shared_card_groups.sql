-- Keys connected through shared cards, found by listing everyone that each key can reach.
WITH RECURSIVE used AS (
    SELECT DISTINCT anon_employee_key AS person, if(trim(card_number, ' ') <> '', card_number, NULL) AS card
    FROM badge_swipes_anonymized
), reach(person, other) AS (
    SELECT person, person FROM used
    UNION
    SELECT reach.person, b.person FROM reach JOIN used a ON a.person = other JOIN used b USING (card)
), grouped AS (
    SELECT person, min(other) AS group_key FROM reach GROUP BY 1
), sizes AS (
    SELECT group_key, count(DISTINCT person) AS group_size, count(DISTINCT card) AS group_cards
    FROM grouped JOIN used USING (person)
    GROUP BY 1
)
SELECT person AS anon_employee_key, sizes.* FROM grouped JOIN sizes USING (group_key)
