-- after re-delivery
SELECT * FROM bronze
