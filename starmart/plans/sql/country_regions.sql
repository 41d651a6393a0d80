-- The shop's reporting regions and their countries.
SELECT region, unnest(countries) AS country
FROM (VALUES
    ('Europa Occidental', ['Austria', 'Belgium', 'Cyprus', 'Denmark', 'Finland', 'France', 'Germany', 'Iceland',
                           'Italy', 'Malta', 'Netherlands', 'Norway', 'Portugal', 'Spain', 'Sweden', 'Switzerland',
                           'United Kingdom']),
    ('Europa del Este', ['Czech Republic', 'EIRE', 'Lithuania', 'Poland']),
    ('América del Norte', ['Canada', 'USA']),
    ('América del Sur', ['Brazil']),
    ('Asia-Pacífico', ['Australia', 'Hong Kong', 'Japan', 'Singapore']),
    ('Medio Oriente', ['Bahrain', 'Israel', 'Lebanon', 'Saudi Arabia', 'United Arab Emirates'])
) AS regions(region, countries)
