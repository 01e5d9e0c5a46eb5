-- Each member's least reachable link. The enclosing query defines memberships (member, link).
WITH RECURSIVE steps AS (
    SELECT DISTINCT a.link, b.link AS next_link FROM memberships AS a JOIN memberships AS b USING (member)
), reachable (link, reached) AS (
    SELECT link, link FROM memberships
    UNION
    SELECT reachable.link, next_link FROM reachable JOIN steps ON steps.link = reached
)
SELECT member, min(reached) AS least_link FROM memberships LEFT JOIN reachable USING (link) GROUP BY member
