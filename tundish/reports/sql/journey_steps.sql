-- Every journey three times, with whether it entered and passed each step.
-- uses: journeys
SELECT *, unnest(['visit_to_signup', 'signup_to_trial', 'trial_to_paid']) AS step,
       unnest([true, depth >= 1, depth >= 2]) AS entered,
       unnest([depth >= 1, depth >= 2, depth >= 3]) AS passed
FROM journeys
