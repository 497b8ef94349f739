WITH sites(site, prefix, decision) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
-- The patterns that are one word, anywhere or at the start of one of the host's labels.
patterns AS (
    SELECT '^' || word || '^' AS name, '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)' AS expression
    FROM unnest(['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'spam', 'porn', 'xxx'])
        AS words(word)
    UNION ALL
    SELECT '||' || word || '^', '^([^/?]*\.)?' || word || '([^a-z0-9]|$)'
    FROM unnest(['adult', 'ads', 'adserver', 'tracker']) AS words(word)
    UNION ALL
    VALUES ('/banner/*/click^', '/banner/.*/click([^a-z0-9]|$)'),
        ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'),
        ('^sessionid=', '(^|[^a-z0-9])sessionid='),
        ('.exe|', '\.exe$')
),
parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        lower(regexp_extract(url, '://([^#]*)', 1)) AS address
    FROM pages
)
SELECT page_id, host, path,
    arg_max(site || prefix, length(site || prefix)) AS rule,
    coalesce(arg_max(decision, length(site || prefix)), if(count(name) > 0, 'block', 'allow'))
        AS verdict,
    if(rule IS NULL, first(name ORDER BY length(name) DESC, name), NULL) AS pattern
FROM parsed
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns ON regexp_matches(address, expression)
GROUP BY page_id, host, path
