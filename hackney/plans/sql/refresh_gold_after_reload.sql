-- after re-delivery
SELECT * FROM fact
