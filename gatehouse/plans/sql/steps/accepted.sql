SELECT * FROM screened WHERE verdict = 'accepted'
