SELECT row_id, list(km ORDER BY "column") AS km FROM ({landmark_distances}) GROUP BY row_id
