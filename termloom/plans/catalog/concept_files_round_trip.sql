SELECT * FROM concept
