TRY_CAST(CASE WHEN starts_with(trim(cell), '-') THEN '-' ELSE '' END || regexp_replace(cell, '[^0-9.]', '', 'g') AS DOUBLE)
