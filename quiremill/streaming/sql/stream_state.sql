-- uses: fold_state
FROM fold_state
