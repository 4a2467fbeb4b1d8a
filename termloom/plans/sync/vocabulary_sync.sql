-- uses: vocabulary_register
SELECT * FROM vocabulary_register
