-- uses: spelling_proposals
SELECT spelling, canonical_state FROM state_spellings
UNION ALL
SELECT name, candidates[1] FROM spelling_proposals WHERE kind = 'state' AND verdict = 'proposed'
