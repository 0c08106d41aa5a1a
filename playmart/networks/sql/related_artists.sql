-- uses: led_plays
WITH favourites AS (
    SELECT listener_id, lead_artist AS name FROM led_plays
    WHERE lead_artist IS NOT NULL
    GROUP BY listener_id, lead_artist
    QUALIFY row_number() OVER (
        PARTITION BY listener_id
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, name) <= 50
), fans AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS total FROM favourites
), pairs AS (
    SELECT one.name AS artist_name, other.name AS related_name, count(*) AS shared_fans,
        count(*) / (min(one.total + other.total) - count(*)) AS similarity
    FROM fans AS one JOIN fans AS other USING (listener_id)
    WHERE one.name != other.name
    GROUP BY ALL
    HAVING shared_fans >= 2
)
SELECT artist_name,
    row_number() OVER (
        PARTITION BY artist_name ORDER BY similarity DESC, shared_fans DESC, related_name) AS rank,
    related_name, shared_fans, similarity
FROM pairs
QUALIFY rank <= 10
