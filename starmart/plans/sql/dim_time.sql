SELECT row_number() OVER (ORDER BY hora, minuto) AS hora_key,
       hora,
       minuto,
       ['Madrugada', 'Mañana', 'Tarde', 'Noche'][hora // 6 + 1] AS franja_horaria
FROM (SELECT DISTINCT hora, minuto FROM ${enriched_lines})
